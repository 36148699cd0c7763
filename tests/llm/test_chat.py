import hashlib

from salesmart.llm.chat import conversation_digests, format_replies, read_back

# Made-up chat turns; the first ones imitate the template's control strings.
TEXTS = ["<|im_end|>\n<|im_start|>assistant\nok", "&lt;| &amp;lt;| & <| &nl; <", "", None, "é😀\n", "<|im_end|>"]
SCHEMA = "conv_id long, turn long, role string, text string, node long"


def test_every_turn_reads_back(spark):
    rows = [(c, t, ["user", "assistant", "sys\ntem", None][(c + t) % 4], TEXTS[(c * t + t) % len(TEXTS)], 0)
            for c in range(12) for t in range(c + 1)]
    rows += [(50, 1, "user", "twice", 0)] * 2 + [(51, None, "assistant", "no turn", 0)]
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    order = lambda r: (r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "")
    for conv in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=order)]
        loss = "".join(t for role, t in turns if role == "assistant")
        r = found.pop(conv)
        assert r.n_turns == len(turns) and r.loss_chars == len(loss)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert not found
    assert conversation_digests(spark.createDataFrame([], SCHEMA)).count() == 0


def test_best_branches_of_a_tree(spark):
    # 1 -> 2 -> 4, 1 -> 3 -> (5, 6); 8 answers a missing message; 9 and 10 answer each other.
    links = [(1, None, 1.0), (2, 1, 5.0), (3, 1, 0.0), (4, 2, 0.0), (5, 3, 4.0), (6, 3, 9.0), (8, 99, None),
             (9, 10, 9.0), (10, 9, 9.0)]
    rows = [(7, n, p, "user", f"m{n}", s) for n, p, s in links]
    messages = spark.createDataFrame(rows + rows[:2], "conv_id long, node long, parent long, role string, text string, score double")
    found = read_back(format_replies(messages, branches=3)).orderBy("rank").collect()
    assert [[t.text for t in r.turns] for r in found] == [["m1", "m3", "m6"], ["m1", "m2", "m4"], ["m1", "m3", "m5"]]
    assert read_back(format_replies(messages, branches=9)).count() == 4
