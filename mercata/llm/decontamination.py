"""Find benchmark passages in training texts, even with words replaced, by spaced seeds.

A seed is a mask over neighbouring words: the hash takes in the words at the
mask's places and ignores those between. Equal hashes align a benchmark item with
a text; the aligned words around the hit are then compared one by one, and the
passage counts if enough of them agree.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.llm.rows import ROW, sized, whole_rows, with_rows
from mercata.workspace import cut_lineage

#: Places of the words that each mask takes in. In a window of 12 words or more no choice of
#: replaced words within the allowed share can hit every place where a mask fits.
MASKS = [(0, 1, 3, 4), (0, 1, 2, 4)]
LONG = 12

#: All masks over four of five words. Shorter items need them: some five neighbouring words
#: of an item have at most one replaced word, and the mask that leaves it out fits there.
SHORT_MASKS = list(combinations(range(5), 4))
SHORT = 5

#: Words that are compared around a hit, and how many of them must agree.
WINDOW = 13
SHARE = 0.8


def _word_hashes(text: str = "text") -> Column:
    """Hashes of a text's words, which are runs of letters and digits in lower case."""
    words = F.btrim(F.regexp_replace(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))),
                                     r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    return F.when(words == "", F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(words, " "), lambda word: F.xxhash64(word)))


def masks_for(n_words: int) -> list[tuple[int, ...]]:
    """Masks that find an item of so many words, whichever of them may be replaced.

    In an item of under ``SHORT`` words none may be, so the mask takes in all of them.
    """
    if n_words < SHORT:
        return [tuple(range(n_words))]
    return MASKS if n_words >= LONG else SHORT_MASKS


def _seeds(texts: DataFrame, key: str, masks: list[tuple[int, ...]]) -> DataFrame:
    """(key, at, seed) for every mask at every place of ``hashes`` where it fits."""
    last = max(map(max, masks))
    shifted = F.arrays_zip(*(F.slice("hashes", i + 1, F.greatest(F.size("hashes") - i, F.lit(0)))
                             .alias(f"w{i}") for i in range(last + 1)))
    placed = texts.select(key, F.posexplode(shifted).alias("at", "w"))
    seeds = F.array(*(F.when(F.col(f"w.w{max(mask)}").isNotNull(),
                             F.xxhash64(F.lit(sum(1 << i for i in mask)),
                                        *(F.col(f"w.w{i}") for i in mask)))
                      for mask in masks))
    return placed.select(key, "at", F.explode(seeds).alias("seed")).where("seed is not null")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(_row, item_id, start, n_words, n_equal): passages of ``benchmark`` items in ``docs``.

    A passage is the window of ``WINDOW`` words (or the whole item, if shorter) that
    agrees best on one alignment of item and text; ``start`` is its first word in the
    text, and at least ``SHARE`` of its words are equal. Items without words are never
    found. ``_row`` numbers the rows of ``docs``.
    """
    items = benchmark.select(
        F.monotonically_increasing_id().alias("item"), "item_id", _word_hashes().alias("hashes"))
    items = cut_lineage(items)
    size = F.size("hashes")
    kind = F.when(size >= LONG, LONG).when(size >= SHORT, SHORT).otherwise(size)
    # Texts get only the seeds of masks that some item needs.
    kinds = sorted({LONG} | {r[0] for r in items.select(kind).distinct().collect() if r[0]})
    wanted = reduce(DataFrame.union, (_seeds(items.where(kind == n), "item", masks_for(n))
                                      for n in kinds))
    wanted = cut_lineage(wanted.select("item", F.col("at").alias("place"), "seed").distinct())
    masks = sorted({mask for n in kinds for mask in masks_for(n)})
    texts = with_rows(docs, "text").select(ROW, _word_hashes().alias("hashes"))
    hits = (_seeds(texts, ROW, masks).join(sized(wanted), "seed")
            .select(ROW, "item", (F.col("at") - F.col("place")).alias("shift")).distinct())
    hits = cut_lineage(hits)

    # Only texts with hits are read again, and their words compared with the items'.
    rows = sized(cut_lineage(hits.select(ROW).distinct()))
    found = (with_rows(docs, "text").join(rows, ROW, "left_semi")
             .select(ROW, _word_hashes().alias("hashes")))
    begin = F.greatest(F.col("shift"), F.lit(0))
    aligned = (found.join(sized(hits), ROW)
               .join(sized(items.withColumnRenamed("hashes", "words")), "item")
               .select(ROW, "item_id", begin.alias("begin"), F.size("words").alias("size"),
                       F.arrays_zip(
                           F.slice("hashes", begin + 1, F.size("words")).alias("a"),
                           F.slice("words", begin - F.col("shift") + 1, F.size("words")).alias("b"))
                       .alias("both")))
    equal = aligned.select(ROW, "item_id", "begin", F.least("size", F.lit(WINDOW)).alias("n_words"),
                           F.transform("both", lambda x: F.coalesce(
                               (x["a"] == x["b"]).cast("int"), F.lit(0))).alias("equal"))
    best = F.array_max(F.transform("equal", lambda _, i: F.struct(
        F.aggregate(F.slice("equal", i + 1, F.col("n_words")), F.lit(0), lambda n, x: n + x)
        .alias("n"), (-i).alias("i"))))
    return (equal.withColumn("best", best).where(F.col("best.n") >= SHARE * F.col("n_words"))
            .select(ROW, "item_id", (F.col("begin") - F.col("best.i")).cast("long").alias("start"),
                    F.col("n_words").cast("long").alias("n_words"),
                    F.col("best.n").cast("long").alias("n_equal")))


def contaminated_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, n_words, n_equal) for every benchmark passage in ``docs``.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``;
    other columns are ignored. Texts without a passage, NULL and empty texts give no
    row, and neither do items without an ``item_id``. Rows that repeat a ``doc_id``
    each give their own. ``docs`` is read more than once and must give its rows in the
    same order each time, as files, tables and checkpoints do.
    """
    named = benchmark.where("item_id is not null")
    overlaps = cut_lineage(benchmark_overlaps(docs, named))
    return (with_rows(docs, "doc_id").join(overlaps, ROW)
            .select("doc_id", "item_id", "start", "n_words", "n_equal"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage; all columns are kept.

    Items without an ``item_id`` count like any other.
    """
    rows = cut_lineage(benchmark_overlaps(docs, benchmark).select(ROW).distinct())
    return whole_rows(docs).join(rows, ROW, "left_anti").select("own.*")
