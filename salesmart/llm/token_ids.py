"""Token ids of many texts, as ``tokenizers`` gives them, with each distinct word encoded once."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

WORD_END, MARK = "</w>", "\0"
CACHED_WORDS = 500_000
# How the vocabulary's tokenizer splits a text into words, in lower case.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Latin letters that normalising leaves alone but for their case, whatever stands beside them.
LETTERS = "a-zß-öø-įı-ňŋ-ž"
CAPITALS = "A-ZÀ-ÖØ-Þ"
PLAIN = re.compile(rf"[{LETTERS}{CAPITALS}!-{{}}~‐-‧]*")  # no "|": it marks special tokens
RUNS = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^{LETTERS}0-9]+")


def bytes_of_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenIds:
    """Encodes texts with the lower-case tokenizer in ``definition`` (the text of its JSON file).

    Such a tokenizer drops white space and joins no characters across it, so words can be
    encoded apart. Words of Latin letters, digits and common punctuation are encoded together
    from the ranks of the vocabulary, all others by the tokenizer itself.
    """

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        rules = json.loads(definition)
        if rules["model"].get("end_of_word_suffix") != WORD_END or json.dumps(SPLIT) not in json.dumps(
                rules["pre_tokenizer"]) or '"Lowercase"' not in json.dumps(rules["normalizer"]):
            raise ValueError("the tokenizer has no lower-case vocabulary with word ends")
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[str, bytes] = {}
        letters, mark, ids = bytes_of_letters(), MARK.encode(), {}
        special = {x["id"] for x in rules["added_tokens"]}
        for token, number in self.tokenizer.get_vocab().items():
            if number not in special:
                plain = token.removesuffix(WORD_END)
                ids[bytes(map(letters.get, plain)) + mark * (plain != token)] = number
        ids[mark] = 0  # it never stays alone: a last letter and its word's end are joined first
        self.tokens = order = sorted(ids, key=lambda x: (len(x) != 2 or x[1:] != mark, ids[x]))
        self.ids = np.array([ids[x] for x in order], np.uint32)
        self.ends = np.array([x.endswith(mark) for x in order])
        self.words = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", special_tokens={},
                                       mergeable_ranks={x: k for k, x in enumerate(order)})

    def ending_in(self, ends: tuple[str, ...]) -> np.ndarray:
        """For each id of the vocabulary, whether it is the end of a word that ends so."""
        found = np.zeros(self.tokenizer.get_vocab_size(), bool)
        found[self.ids] = [x.endswith(tuple(e.encode() + MARK.encode() for e in ends)) for x in self.tokens]
        return found

    def learn(self, words: set[str]) -> None:
        plain = list(filter(PLAIN.fullmatch, words))
        runs = [w if w.isalpha() else MARK.join(RUNS.findall(w)) for w in map(str.lower, plain)]
        tokens = self.words.encode_to_numpy(MARK.join([*runs, ""]), disallowed_special=())
        word_ends = np.append(0, np.flatnonzero(self.ends[tokens]) + 1)
        counts = [0, *(run.count(MARK) + (run != "") for run in runs)]
        cuts = (4 * word_ends[np.cumsum(counts)]).tolist()
        self.known.update(zip(plain, map(self.ids[tokens].tobytes().__getitem__, map(slice, cuts, cuts[1:]))))
        others = list(words.difference(plain))
        encoded = self.tokenizer.encode_batch_fast(others, add_special_tokens=False)
        self.known.update((w, np.array(x.ids, "<u4").tobytes()) for w, x in zip(others, encoded))

    def of(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        words = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known = {}
        if new := set().union(*words).difference(self.known):
            self.learn(new)
        return [b"".join(map(self.known.__getitem__, w)) for w in words]
