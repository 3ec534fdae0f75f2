"""Pack documents by powers of two, so that no sequence mixes documents or has padding.

A document of n tokens is cut by the binary digits of n: full sequences first,
then one piece for each digit that is set, from large to small. Every piece is a
sequence of its own whose length is a power of two. Sequences of equal length
form a bucket, and a trainer draws each batch from one bucket.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.llm.rows import slices
from mercata.llm.tokens import id_bytes, read_tokenizer


def piece_lengths(n: int, longest: int) -> list[int]:
    """Powers of two up to ``longest`` that add up to ``n``, none smaller than the next."""
    rest = n % longest
    return [longest] * (n // longest) + [
        1 << bit for bit in range(rest.bit_length() - 1, -1, -1) if rest >> bit & 1]


def pack_by_binary_length(docs: DataFrame, tokenizer_path: str, *, longest: int = 2048,
                          end: int = 1) -> DataFrame:
    """One row per piece, and so per sequence, of every row of ``docs``.

    Returns ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``bucket`` (the binary logarithm of the length).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each text is
    followed by the id ``end``, so a NULL or empty text is one piece of one token.
    Rows that repeat a ``doc_id`` are packed each by itself. ``longest`` must be a
    power of two. Nothing is shuffled; sequence numbers come from the place of a
    piece in its partition, so a task that runs again gives the same ones.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    tokenizer = read_tokenizer(tokenizer_path)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = id_bytes(tokenizer, end=end)
        for batch in slices(batches):
            pieces = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(),
                                   encode([t or "" for t in batch["text"].to_pylist()])):
                start, n = 0, len(ids) // 4
                for length in piece_lengths(n, longest):
                    pieces.append((doc_id, start, length, ids[4 * start:4 * (start + length)], n,
                                   length.bit_length() - 1))
                    start += length
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*pieces), kinds)],
                                  names=names)

    names = ["doc_id", "start", "length", "ids", "doc_tokens", "bucket"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32()]
    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(cut, "doc_id bigint, start bigint, length bigint, ids binary, "
                             "doc_tokens bigint, bucket int")
            .withColumn("sequence_id", F.monotonically_increasing_id()))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet, one folder per length, for batches of equal length."""
    pieces.write.partitionBy("bucket").parquet(path)
