import os
import random

from tokenizers import Tokenizer

from salesmart.llm.token_ids import TokenIds

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["", " ", "It's well. it's.. well, WELL,well 'S ''s 's'll x''ll DON'T", "a\x85b c\x1cd é, É. ΣΑΣ. İ, İx क़, ज़. ड़,",
         "x<|endoftext|>Y z<|ENDOFTEXT|>. a|b <|", "12,5. 3.²½", "日本語. 日本,", "a ́b é, é", "ﬁ. Å, \0 a\0b"]


def assert_same(encoder, texts):
    expected = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
    for text, ids, e in zip(texts, encoder.of(texts), expected):
        assert memoryview(ids).cast("I").tolist() == e.ids, text


def test_ids_equal_the_tokenizers():
    with open(FILE, encoding="utf-8") as file:
        encoder = TokenIds(file.read())
    assert_same(encoder, TEXTS)
    letters = [chr(k) for k in range(0x21, 0x3000) if chr(k).isprintable()]
    assert_same(encoder, [f"{c}, {c}b. a{c}! 1{c}'s{c}" for c in letters])
    rng = random.Random(1)
    vocabulary = sorted(t.removesuffix("</w>") for t in encoder.tokenizer.get_vocab() if t.isascii())
    joined = ["".join(rng.choices(vocabulary, k=rng.randint(1, 4))) for _ in range(60_000)]
    plain = [c for k in range(0x21, 0x180) if (c := chr(k)).isprintable()]
    joined += ["".join(rng.choices(plain, k=rng.randint(1, 9))) for _ in range(20_000)]
    assert_same(encoder, [" ".join(joined[k:k + 100]) for k in range(0, len(joined), 100)])


def test_sentence_ends():
    with open(FILE, encoding="utf-8") as file:
        encoder = TokenIds(file.read())
    ends = encoder.ending_in((".", "!"))
    ids = Tokenizer.from_file(FILE).encode("One. two, three?! four... !five .x", add_special_tokens=False).ids
    assert ends[ids].tolist() == [False, True, False, False, False, True, False, True, True, False, True, False]
