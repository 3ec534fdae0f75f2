"""Near-duplicate documents by SimHash fingerprints and chains of matching segments.

Two 64-bit fingerprints that differ in at most d bits are cut into a ring of m
segments. On average a segment then has d/m differing bits, and some run of
segments stays within that average at every length: its first l segments differ
in at most l*d/m bits together. With m > 2d the first two segments of such a
chain must be equal. They are the join key; longer prefixes of the chain prune
the candidates before whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.llm.components import connected_components
from mercata.llm.rows import ROW, slices, utf8, whole_rows, with_rows
from mercata.workspace import cut_lineage

BITS = 64

#: Fingerprints under one key that are compared with each other directly.
DIRECT = 32


def fingerprints(docs: DataFrame, *, words: int = 3) -> DataFrame:
    """(_row, doc_id, fingerprint) for rows with ``_row``, ``doc_id`` and ``data`` (binary text).

    A-Z count as a-z. Every run of ``words`` words, repeats included, is hashed; a
    text with fewer words is one run. A bit is set if more than half of the hashes
    have it. A text without words has fingerprint 0.
    """
    def hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np
        from xxhash import xxh64_intdigest

        def fingerprint(data: bytes) -> int:
            tokens = data.lower().split()
            if not tokens:
                return 0
            runs = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
            hashes = np.fromiter((xxh64_intdigest(b" ".join(run), 42) for run in runs), "<u8")
            ones = sum(np.unpackbits(hashes[i:i + 65536].view("u1").reshape(-1, 8), axis=1,
                                     bitorder="little").sum(axis=0, dtype="i8")
                       for i in range(0, len(hashes), 65536))
            return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])

        for batch in slices(batches):
            found = pa.array(map(fingerprint, batch["data"].to_pylist()), pa.int64())
            yield pa.record_batch([batch[ROW], batch["doc_id"], found],
                                  names=[ROW, "doc_id", "fingerprint"])

    return docs.select(ROW, "doc_id", "data").mapInArrow(
        hash_texts, f"{ROW} bigint, doc_id bigint, fingerprint bigint")


def _mask(*segments: int) -> Column:
    """The bits of some segments as a signed 64-bit number."""
    mask = sum(segments)
    return F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask)


def close_fingerprints(distinct: DataFrame, *, max_bits: int = 2) -> DataFrame:
    """Links (a, b) between fingerprints at most ``max_bits`` apart that connect all such.

    ``distinct`` has one column of distinct fingerprints. Under most keys lie few of
    them, and each pair that passes the chain filter is compared. More than
    ``DIRECT`` under one key would give too many pairs. Those are linked through the
    values one flipped bit away: two fingerprints reach a common one exactly if they
    are two bits apart or less. At most 65 share a value, and each is linked to the
    smallest there, so the work grows with their number and no connection is lost.
    This holds for a distance of two, the only one supported.
    """
    if max_bits != 2:
        raise ValueError("only a distance of two bits is supported")
    count = 2 * max_bits + 1
    cuts = [BITS * i // count for i in range(count + 1)]
    ring = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    chains = [ring[i:] + ring[:i] for i in range(count)]

    value = F.col(distinct.columns[0])
    keys = cut_lineage(distinct.select(value.alias("f"), F.posexplode(F.array(*(
        value.bitwiseAND(_mask(*chain[:2])) for chain in chains))).alias("chain", "key")))
    sizes = keys.groupBy("chain", "key").agg(F.count("*").alias("size")).where("size > 1")
    shared = cut_lineage(keys.join(sizes, ["chain", "key"]))

    few = shared.where(F.col("size") <= DIRECT)
    differing = F.col("x.f").bitwiseXOR(F.col("y.f"))
    within = F.lit(False)
    for i, chain in enumerate(chains):
        steps = F.col("chain") == i
        for length in range(3, count + 1):
            steps &= (F.bit_count(differing.bitwiseAND(_mask(*chain[:length])))
                      <= length * max_bits // count)
        within |= steps
    pairs = (few.alias("x").join(few.alias("y"), ["chain", "key"])
             .where(F.col("x.f") < F.col("y.f")).where(within)
             .where(F.bit_count(differing) <= max_bits)
             .select(F.col("x.f").alias("a"), F.col("y.f").alias("b")))

    many = shared.where(F.col("size") > DIRECT).select("f").distinct()
    flips = F.array(F.lit(0).cast("long"), *(_mask(1 << i).cast("long") for i in range(BITS)))
    reached = many.select("f", F.explode(flips).alias("flip")).select(
        "f", F.col("f").bitwiseXOR(F.col("flip")).alias("value"))
    smallest = reached.groupBy("value").agg(F.min("f").alias("b"))
    hubs = reached.join(smallest, "value").where("f <> b").select(F.col("f").alias("a"), "b")
    return pairs.union(hubs).distinct()


def _grouped(docs: DataFrame, words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """Rows with fingerprints, and for each distinct fingerprint the first row of its group."""
    rows = with_rows(docs, "doc_id", "text").select(
        ROW, F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("data"))
    marked = cut_lineage(fingerprints(rows, words=words))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    classes = cut_lineage(marked.groupBy("fingerprint").agg(F.min(order).alias("first")))
    groups = connected_components(
        close_fingerprints(classes.select("fingerprint"), max_bits=max_bits))
    named = cut_lineage(classes.join(groups, classes.fingerprint == groups.id, "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")))
    firsts = named.groupBy("component").agg(F.min("first").alias("first"))
    return marked, named.select("fingerprint", "component").join(firsts, "component")


def near_duplicates(docs: DataFrame, *, words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that can be reached over links.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. NULL and empty
    texts have fingerprint zero and are linked like any other. Documents with equal
    fingerprints are one class from the start, so a large group of copies is never
    expanded into pairs. Rows that repeat a ``doc_id`` each get a row. Rows without a
    ``doc_id`` are linked too; a component of such rows only has no ``component_id``.
    """
    marked, groups = _grouped(docs, words, max_bits)
    return marked.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def one_of_each_group(docs: DataFrame, *, words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` without near-duplicates: the row with the smallest id of each component stays.

    All columns are kept; of rows that repeat the smallest id, the first stays.
    ``docs`` is read twice and must give its rows in the same order each time, as
    files, tables and checkpoints do.
    """
    _, groups = _grouped(docs, words, max_bits)
    kept = groups.select(F.col(f"first.{ROW}").alias(ROW)).distinct()
    return whole_rows(docs).join(kept, ROW, "left_semi").select("own.*")
