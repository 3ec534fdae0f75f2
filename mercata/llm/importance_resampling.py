"""Draw the documents that look most like a target corpus, by hashed n-gram importance.

Every run of a few words falls into one of a fixed number of buckets. How much more
often a bucket occurs in the target than in the corpus is its gain, and a document's
weight is the mean gain over its n-grams. Gumbel noise added to the weights turns the
highest scores into a random draw without replacement that favours high weights.

Tasks send one count for each bucket, and each task gets one gain for each bucket back,
so what is shuffled and broadcast depends on the number of buckets alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercata.llm.ngram_table import PADDING, intern
from mercata.llm.rows import ROW, slices, stored, utf8, whole_rows, with_rows

#: Buckets of n-grams, and the most words in one.
BUCKETS = 10_000
WORDS = 2

#: Letters and digits as they are, A-Z as a-z, and all other ASCII characters as spaces.
_CLEAN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def clean_words(data: bytes) -> bytes:
    """The words of a text in lower case, joined by single spaces."""
    return b" ".join(data.translate(_CLEAN).split())


def _features(texts: list[bytes], words: int, buckets: int
              ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(words of each text, text of each n-gram, bucket of each n-gram's slot, its slot)."""
    clean = [clean_words(data) for data in texts]
    counts = np.array([c.count(b" ") + 1 if c else 0 for c in clean], "i8")
    buffer = b"\n".join(clean) + PADDING
    raw = np.frombuffer(buffer, "u1", len(buffer) - len(PADDING))
    ends = np.append(np.flatnonzero((raw == 32) | (raw == 10)), len(raw))
    starts = np.append(0, ends[:-1] + 1)
    starts, ends = starts[ends > starts], ends[ends > starts]
    owner = np.repeat(np.arange(len(texts)), counts)
    runs = []
    for n in range(min(words, len(starts))):
        first = np.flatnonzero(owner[:len(owner) - n] == owner[n:])
        runs.append((starts[first], ends[first + n] - starts[first], owner[first]))
    if not runs:
        none = np.zeros(0, "i8")
        return counts, none, none, none
    begin, length, owner = map(np.concatenate, zip(*runs))
    slots, holders = intern(buffer, begin, length)
    taken = np.flatnonzero(holders >= 0)
    held = holders[taken]
    bucket = np.zeros(len(holders), "i8")
    bucket[taken] = [crc32(buffer[a:b]) % buckets for a, b in zip(
        begin[held].tolist(), (begin[held] + length[held]).tolist())]
    return counts, owner, bucket, slots


def bucket_counts(docs: DataFrame, *, words: int = WORDS, buckets: int = BUCKETS) -> np.ndarray:
    """How many n-grams of all texts of ``docs`` (column ``data``) fall into each bucket."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, "i8")
        for batch in slices(batches, 1 << 20):
            _, _, bucket, slots = _features(batch["data"].to_pylist(), words, buckets)
            occurrences = np.bincount(slots, minlength=len(bucket))
            total += np.bincount(bucket, occurrences, minlength=buckets).astype("i8")
        filled = np.flatnonzero(total)
        yield pa.record_batch([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    found = (docs.select("data").mapInArrow(count, "bucket bigint, n bigint")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    total = np.zeros(buckets, "i8")
    total[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much likelier each bucket is in the target, rounded down."""
    more = (target + 1.0) * (source.sum() + float(len(source)))
    less = (source + 1.0) * (target.sum() + float(len(source)))
    return np.floor(1000 * np.log(more / less)).astype("i8")


def importance_ranks(docs: DataFrame, target: DataFrame, *, percent: int = 25,
                     min_words: int = 20, seed: int = 7, words: int = WORDS,
                     buckets: int = BUCKETS) -> DataFrame:
    """(_row, doc_id, n_features, weight, score, rank) for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``; other columns are
    ignored. ``n_features`` counts a text's runs of one to ``words`` words, repeats
    included; ``weight`` is their mean gain, rounded down, or 0 without any. ``score``
    adds the noise, which follows from ``seed`` and ``doc_id`` alone. Of the documents
    with at least ``min_words`` words, ``percent`` in 100 are drawn: ``rank`` counts them
    from the highest score on, ties in order of ``doc_id``, and is NULL for all others.

    NULL and empty texts have no words. Rows that repeat a ``doc_id`` share its noise and
    are ranked each by itself, in the order of the rows; a missing ``doc_id`` comes first.
    """
    rows = with_rows(docs, "doc_id", utf8().alias("data"))
    gains = bucket_gains(
        bucket_counts(rows, words=words, buckets=buckets),
        bucket_counts(target.select(utf8().alias("data")), words=words, buckets=buckets))
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            counts, owner, bucket, slots = _features(batch["data"].to_pylist(), words, buckets)
            n = np.bincount(owner, minlength=len(counts))
            # Sums of whole numbers below 2**53 are exact in doubles.
            total = np.bincount(owner, shared.value[bucket][slots], minlength=len(counts))
            weight = total.astype("i8") // np.maximum(n, 1)
            yield pa.record_batch([batch[ROW], batch["doc_id"], pa.array(counts), pa.array(n),
                                   pa.array(weight)],
                                  names=[ROW, "doc_id", "n_words", "n_features", "weight"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    weighed = rows.mapInArrow(weigh, f"{ROW} bigint, doc_id {kind}, n_words bigint, "
                                     "n_features bigint, weight bigint")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"),
                                                           F.lit(""))), 256)
    number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))
    scored = stored(weighed.withColumn("score", F.col("weight") + noise), "importance-scores")

    # Scores are whole numbers in a narrow range, so their counts fit one small table. It
    # gives the place of each score; only documents of one score are put in order.
    long_enough = F.col("n_words") >= min_words
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    counts = scored.where(long_enough).groupBy("score").agg(F.count("*").alias("n")).select(
        "score", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"))
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = (scored.where(long_enough).join(counts.where(F.col("before") < drawn), "score")
              .select(ROW, (F.col("before") + F.row_number().over(
                  Window.partitionBy("score").orderBy("doc_id", ROW))).alias("rank"))
              .where(F.col("rank") <= drawn))
    return scored.join(ranked, ROW, "left").select(ROW, "doc_id", "n_features", "weight", "score",
                                                   "rank")


def resample(docs: DataFrame, target: DataFrame, **options: int) -> DataFrame:
    """The drawn rows of ``docs`` with all their columns; ``options`` as in importance_ranks."""
    drawn = importance_ranks(docs, target, **options).where("rank is not null").select(ROW)
    return whole_rows(docs).join(drawn, ROW, "left_semi").select("own.*")
