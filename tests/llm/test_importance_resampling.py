"""Importance resampling against brute force, on made-up rows that include odd ones."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from mercata.llm import importance_resampling, ngram_table

SCHEMA = "doc_id long, text string, _row string, score string, rank long"
VOCABULARY = ["river", "Stone", "über", "a", "x1", "light", "of", "internationalisation" * 3, "né"]


def _text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(VOCABULARY) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))


TEXTS = [*((i, _text(i, 10 + 3 * i)) for i in range(40)), (40, None), (41, ""), (42, " ,;\t"),
         (43, "x" * 3000), (44, _text(3, 19)), (45, _text(3, 45)), (46, _text(3, 45))]
TARGET = [_text(100, 200), None, "", "light of light"]


def _grams(text: str | None) -> Counter:
    clean = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", clean)
    return Counter(words) + Counter(map(" ".join, zip(words, words[1:])))


def _expected(percent: int) -> list[tuple]:
    def counts(texts):
        total = Counter()
        for text in texts:
            for gram, n in _grams(text).items():
                total[zlib.crc32(gram.encode()) % 10000] += n
        return total

    source, target = counts(t for _, t in TEXTS), counts(TARGET)
    s, t = source.total(), target.total()
    rows = []
    for doc_id, text in TEXTS:
        grams = _grams(text)
        gain = sum(n * math.floor(1000 * math.log(
            (target[b] + 1) * (s + 10000) / ((source[b] + 1) * (t + 10000))))
            for g, n in grams.items() for b in [zlib.crc32(g.encode()) % 10000])
        weight = gain // max(1, grams.total())
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((doc_id, grams.total(), weight, score))
    long = sorted((-score, doc_id) for doc_id, n, _, score in rows if (n + 1) // 2 >= 20)
    rank = {doc_id: i + 1 for i, (_, doc_id) in enumerate(long[:len(long) * percent // 100])}
    return [(*row, rank.get(row[0])) for row in rows]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash", 0) for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def _target(spark):
    return spark.createDataFrame([(t,) for t in TARGET], "text string")


@pytest.mark.parametrize("percent", [25, 100, 0])
def test_ranks_equal_brute_force(spark, docs, percent):
    got = importance_resampling.importance_ranks(docs, _target(spark), percent=percent)
    got = got.select("doc_id", "n_features", "weight", "score", "rank").collect()
    assert sorted(map(tuple, got)) == sorted(_expected(percent))


def test_resampling_keeps_whole_rows(spark, docs):
    got = importance_resampling.resample(docs, _target(spark))
    assert got.columns == docs.columns
    drawn = {row[0] for row in _expected(25) if row[-1]}
    assert {r.doc_id: r.text for r in got.collect()} == {i: t for i, t in TEXTS if i in drawn}


def test_repeated_and_missing_ids_are_ranked_each(spark):
    rows = [(None, _text(1, 30)), (None, _text(1, 30)), (5, _text(2, 30)), (5, _text(2, 30))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    got = importance_resampling.importance_ranks(docs, _target(spark), percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4]


def test_empty_tables(spark, docs):
    nothing = spark.createDataFrame([], SCHEMA)
    assert importance_resampling.importance_ranks(nothing, _target(spark)).count() == 0
    got = importance_resampling.importance_ranks(docs, nothing)
    assert got.count() == len(TEXTS)


def test_interned_spans():
    rng = random.Random(4)
    words = [bytes(rng.choice(b"ab") for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 12, 31, 32, 70])))
             for _ in range(5000)]
    buffer = b"".join(words) + ngram_table.PADDING
    lengths = np.array([len(w) for w in words])
    starts = np.append(0, np.cumsum(lengths)[:-1])
    hashes = ngram_table.span_hashes(buffer, starts, lengths)
    assert hashes.tolist() == list(map(xxh64_intdigest, words))
    # Equal hashes for all must not put different words into one slot.
    for given in (None, np.full(len(words), 7, "u8")):
        some = slice(None) if given is None else slice(300)
        slots, holders = ngram_table.intern(buffer, starts[some], lengths[some],
                                            None if given is None else given[some])
        by_slot = {}
        for slot, word in zip(slots.tolist(), words):
            assert by_slot.setdefault(slot, word) == word
            assert words[holders[slot]] == word
        assert len(by_slot) == len(set(words[some]))
