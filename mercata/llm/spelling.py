"""Group spelling variants: words that differ in one letter, and the form each belongs to.

A word's letters, counted, form a binary vector with one place for "the first e", one for
"the second e" and so on. One replaced letter changes two places, an inserted or deleted
one changes one. The places are dealt into parts; if at most k places of two vectors
differ, some choice of all parts but k agrees completely. Each such choice is enumerated
as a signature and words meet by equal signatures. A signature also takes in the half of
the word that the change has not touched, which keeps anagrams apart and loses nothing:
one change lies in one half. Words that meet are then compared letter by letter.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import combinations
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.llm.rows import slices, stored, utf8
from mercata.llm.terms import count_terms, one_by_one
from mercata.workspace import cut_lineage

#: Letters of Latin-1, with A-Z as a-z.
LETTERS = "a-zÀ-ÿ"
#: Parts that the places of a vector are dealt into.
PARTS = 3


@lru_cache(1 << 16)
def _part(letter: str, nth: int) -> int:
    return crc32(f"{letter}{nth}".encode()) % PARTS


def vector_parts(word: str) -> list[str]:
    """The letters of a word, sorted, in the part that each one's place belongs to."""
    parts: list[list[str]] = [[] for _ in range(PARTS)]
    last, nth = "", 0
    for letter in sorted(word):
        nth = nth + 1 if letter == last else 0
        last = letter
        parts[_part(letter, nth)].append(letter)
    return list(map("".join, parts))


def signatures(word: str) -> Iterator[tuple[str, int]]:
    """(signature, side) of a word.

    Words of one length meet on side 0 with side 0. Of two words whose lengths differ by
    one, the shorter meets on side 1 with the longer on side 2.
    """
    parts, size = vector_parts(word), len(word)
    for shorter, changed, side in ((size, 2, 0), (size, 1, 1), (size - 1, 1, 2)):
        half = shorter // 2
        halves = ("<" + word[:half], ">" + word[size - (shorter - half):])
        for chosen in combinations(range(PARTS), PARTS - changed):
            equal = " ".join(f"{i}{parts[i]}" for i in chosen)
            for same in halves:
                yield f"{changed} {shorter} {equal} {same}", side


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n), both ways, for all words one changed code point apart.

    ``words`` has distinct ``word`` strings and their number ``n``.
    """
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        for batch in slices(batches, 1 << 18):
            found = [(xxh64_intdigest(signature) - (1 << 63), side, word, n)
                     for word, n in zip(batch["word"].to_pylist(), batch["n"].to_pylist())
                     for signature, side in signatures(word)]
            yield pa.record_batch(
                [pa.array(c, t) for c, t in zip(zip(*found), kinds)], names=names)

    names, kinds = ["signature", "side", "word", "n"], [pa.int64(), pa.int8(), pa.string(),
                                                        pa.int64()]
    signed = words.select("word", "n").mapInArrow(
        sign, "signature bigint, side tinyint, word string, n bigint")
    a, b = signed.alias("a"), signed.alias("b")
    one_length = (F.col("a.side") == 0) & (F.col("b.side") == 0) & (F.col("a.word") < F.col("b.word"))
    two_lengths = (F.col("a.side") == 1) & (F.col("b.side") == 2)
    pairs = (a.join(b.hint("merge"), "signature").where(one_length | two_lengths)
             .where(F.levenshtein("a.word", "b.word", 1) == 1)
             .select(F.struct("a.word", "a.n").alias("x"), F.struct("b.word", "b.n").alias("y"))
             .distinct())
    both = pairs.select(F.explode(F.array(F.struct("x", "y"), F.struct(
        F.col("y").alias("x"), F.col("x").alias("y")))).alias("p"))
    return both.select("p.x.word", "p.x.n", F.col("p.y.word").alias("near"),
                       F.col("p.y.n").alias("near_n"))


def word_counts(docs: DataFrame, *, min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n) for the words of ``text`` that are long and frequent enough."""
    run = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def words(data: bytes) -> list[str]:
        return run.findall(data.lower().decode("utf-8", "replace"))

    rows = docs.select(utf8().alias("data"), F.lit(True).alias("learn"))
    return (count_terms(rows, one_by_one(words)).where(F.col("n") >= min_count)
            .select(F.col("term").cast("string").alias("word"), "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the last form that is reached from each word over ``form``.

    Every round doubles the length of the way that is known, so a few are enough: each
    step leads to a word several times as frequent.
    """
    known = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = known.select(F.col("word").alias("root"), F.col("root").alias("next"))
        known = cut_lineage(known.join(ahead.hint("merge"), "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("on")))
        if known.where("on").isEmpty():
            return known.select("word", "root")
        known = known.select("word", "root")


def spelling_variants(docs: DataFrame, *, min_letters: int = 6, min_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of a corpus.

    Words are runs of Latin-1 letters in all texts, with A-Z as a-z, that have at least
    ``min_letters`` letters and occur at least ``min_count`` times; ``n`` counts them.
    Words are near if one inserted, deleted or replaced letter turns one into the other,
    and ``n_near`` counts a word's near words. Its ``form`` is the most frequent of them
    (of equally frequent ones the first in code point order), if that is at least
    ``ratio`` times as frequent as the word, and ``form_n`` is its number; else both are
    NULL. ``root`` is what forms of forms lead to in the end, or the word itself.

    ``docs`` has ``text``; other columns are ignored. NULL and empty texts have no words,
    repeated rows count each time, and a corpus without frequent words gives no rows.
    Tables of words are joined by sorting: compressed they look small enough to be sent to
    every task, but unpacked they can fill the memory of Spark's driver.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, or forms could lead in a circle")
    counted = stored(word_counts(docs, min_letters=min_letters, min_count=min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = (near_words(counted).groupBy("word")
            .agg(F.count("*").alias("n_near"), best.alias("best")))
    form_n = -F.col("best.less")
    is_form = form_n >= ratio * F.col("n")
    words = cut_lineage(counted.join(near.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, form_n).alias("form_n")))
    roots = _roots(words.where("form is not null"))
    return words.join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
