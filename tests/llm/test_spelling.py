"""Spelling variants against brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from mercata.llm import spelling


def _near(a: str, b: str) -> bool:
    """One inserted, deleted or replaced letter apart."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _changed(word: str, rng: random.Random) -> str:
    i, letter = rng.randrange(len(word)), rng.choice("abeéß×")
    return rng.choice([word[:i] + word[i + 1:], word[:i] + letter + word[i:],
                       word[:i] + letter + word[i + 1:]])


def _corpus() -> Counter:
    """Made-up words, their misspellings, and misspellings of those."""
    rng, words = random.Random(2), Counter()
    for _ in range(60):
        word, n = "".join(rng.choice("abeéß") for _ in range(rng.randrange(6, 12))), 700
        while n > 1:
            words[word] += n
            for _ in range(3):
                words[_changed(word, rng)] += rng.choice([n // 6, n // 4])
            word, n = _changed(word, rng), n // 6
    return words


def test_variants_equal_brute_force(spark):
    corpus = _corpus()
    expected = {w: n for w, n in corpus.items() if n >= 5 and len(w) >= 6}
    near = {w: [] for w in expected}
    for a, b in combinations(expected, 2):
        if _near(a, b):
            near[a].append(b)
            near[b].append(a)
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda w: (-expected[w], w), default=None)
        forms[word] = best if best and expected[best] >= 5 * expected[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    rows = [((" " if i % 2 else ", ").join([w.upper() if w.isascii() else w] * n), "clash")
            for i, (w, n) in enumerate(corpus.items())]
    rows += [(None, "clash"), ("", "clash"), ("123 short", "clash")]
    docs = spark.createDataFrame(rows, "text string, word string")
    got = {r.word: r for r in spelling.spelling_variants(docs).collect()}
    assert got.keys() == expected.keys()
    for word, row in got.items():
        assert (row.n, row.n_near, row.form, row.root, row.form_n) == (
            expected[word], len(near[word]), forms[word], root(word), expected.get(forms[word])), word
    assert any(r.form and r.root != r.form for r in got.values())


def test_signatures_meet_for_every_change():
    rng = random.Random(3)
    for _ in range(3000):
        word = "".join(rng.choice("aabcé") for _ in range(rng.randrange(2, 9)))
        other = _changed(word, rng)
        if _near(word, other):
            short, long = sorted([word, other], key=len)
            sides = (0, 0) if len(short) == len(long) else (1, 2)
            keys = [{s for s, side in spelling.signatures(w) if side == wanted}
                    for w, wanted in zip((short, long), sides)]
            assert keys[0] & keys[1], (word, other)


def test_no_words(spark):
    nothing = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(nothing).count() == 0
    rare = spark.createDataFrame([("unrepeated words only",)], "text string")
    assert spelling.spelling_variants(rare).count() == 0


def test_word_tables_are_not_broadcast(spark):
    docs = spark.createDataFrame([("walking " * 30 + "walkinG walkin " * 5,)], "text string")
    found = spelling.spelling_variants(docs)
    assert {r.word for r in found.collect()} == {"walking", "walkin"}
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
