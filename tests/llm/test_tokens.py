"""Token ids of texts against those that the tokenizer gives for each whole text."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from mercata.llm import tokens

#: Made up to meet the rules of tokenizers: white space, signs, case, accents and special tokens.
PIECES = ["the", "Then", "don't", "'LL", "'s", "a", "Z", "É", "ß", "ÿ", "×", "ª", "µ", "Σ", "ς", "İ",
          "J", "̌", "́", "字", "가", "٣", "½", "0", "9", "'", "<|", "|>", "<|endoftext|>",
          "</w>", "-", ".", ",", "!?", "_", "\\", "[", "\x00", "\x1c", "\x1f", "\x7f", "\x85", "\xa0",
          " ", "​", "　", "\t", "\r\n", "\n", " ", " ", " ", "  ", "😀"]


def _path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_are_those_of_whole_texts(name):
    rng = random.Random(4)
    texts = ["", " \n", *("".join(rng.choices(PIECES, k=rng.randint(1, 25))) for _ in range(4000))]
    found = tokens.id_bytes(tokens.read_tokenizer(_path(name)), end=1)(texts)
    expected = Tokenizer.from_file(_path(name)).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [[*e.ids, 1] for e in expected]


def test_no_texts_and_no_words():
    encode = tokens.id_bytes(tokens.read_tokenizer(_path("word_bpe_49k.json")), end=1)
    assert encode([]) == []
    assert encode(["", "\n"]) == [b"\x01\0\0\0"] * 2


class _Counted:
    """A tokenizer that counts the characters it is given."""

    def __init__(self, inner: Tokenizer, sent: list[int]):
        self._inner, self._sent = inner, sent

    def encode_batch_fast(self, texts, **options):
        self._sent.append(sum(map(len, texts)))
        return self._inner.encode_batch_fast(texts, **options)


def test_words_are_encoded_once_whatever_parts_them(monkeypatch):
    tokenizer = tokens.read_tokenizer(_path("word_bpe_49k.json"))
    monkeypatch.setattr(tokens, "_ENCODERS", {})
    encode = tokens.id_bytes(tokenizer, end=1)
    encoder, sent = tokens._ENCODERS[hash(tokenizer)], []
    for name, value in list(vars(encoder).items()):
        if isinstance(value, Tokenizer):
            monkeypatch.setattr(encoder, name, _Counted(value, sent))
    words = ["river", "stone", "walks", "light", "green", "Über", "door", "house"]
    encode([f"{a}\n{b.upper()}, {a}." for a in words for b in words])
    assert sum(sent) <= 2 * len(" ".join(words))
