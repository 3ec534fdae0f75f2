"""Sum a value of each term over the terms of every document.

A corpus has far fewer distinct terms than term occurrences, so a value that
costs something to find (a piece count, a probability) is found once for each
distinct term and then joined to the documents' term frequencies.

The join moves only what it has to. The ``FREQUENT`` most frequent terms, whose
number and length are bounded, travel to the tasks as a dictionary and cover
most occurrences where the text is read. Every other term goes through an
ordinary shuffled join, one row per document and distinct term.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.llm.rows import ROW, slices

#: Most terms that are sent to every task, and the longest of them in bytes.
FREQUENT = 1 << 17
FREQUENT_BYTES = 128

#: Counts that a task gathers, a term at most once for each slice of texts, before it hands them on.
_HELD = 800_000

#: From binary texts to the list of terms of each.
Split = Callable[[pa.Array], pa.ListArray]


def one_by_one(split: Callable[[bytes], list]) -> Split:
    """A function that splits one text, applied to all texts of an array."""
    return lambda texts: pa.array(map(split, texts.to_pylist()), pa.list_(pa.binary()))


def count_terms(docs: DataFrame, split: Split, *, least: int = 1) -> DataFrame:
    """(term, n, n_learnt): occurrences of every distinct term.

    With a larger ``least``, tasks leave out what they saw fewer times since they last
    handed counts on. That is enough to find frequent terms, and most others stay away.

    ``docs`` holds ``data`` (binary) and ``learn`` (boolean); ``n_learnt``
    counts the occurrences in rows where ``learn`` is true. Tasks count before
    they shuffle, so a term that fills a third of the corpus costs one row a task.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def flush() -> Iterator[pa.RecordBatch]:
            if held:
                sums = pa.concat_tables(held).group_by("term").aggregate(
                    [("n", "sum"), ("n_learnt", "sum")]).rename_columns(["term", "n", "n_learnt"])
                held.clear()
                yield from sums.filter(pc.field("n") >= least).to_batches(max_chunksize=50_000)

        for batch in slices(batches):
            learn = pc.fill_null(batch["learn"], False)
            for learnt, texts in ((1, batch.filter(learn)), (0, batch.filter(pc.invert(learn)))):
                terms, n = split(texts["data"]).flatten().value_counts().flatten()
                held.append(pa.table({"term": terms, "n": n, "n_learnt": pc.multiply(n, learnt)}))
            if sum(map(len, held)) > _HELD:
                yield from flush()
        yield from flush()

    return (docs.select("data", "learn")
            .mapInArrow(count, "term binary, n bigint, n_learnt bigint")
            .groupBy("term").agg(F.sum("n").alias("n"), F.sum("n_learnt").alias("n_learnt")))


def frequent_terms(values: DataFrame, names: list[str]) -> dict[bytes, tuple]:
    """The most frequent terms with their values, at most ``FREQUENT`` of them."""
    top = (values.where(F.octet_length("term") <= FREQUENT_BYTES)
           .orderBy(F.desc("n"), "term").limit(FREQUENT).select("term", *names).toArrow())
    return dict(zip(top["term"].to_pylist(), zip(*(top[c].to_pylist() for c in names))))


def term_sums(docs: DataFrame, split: Split, values: DataFrame, names: list[str]) -> DataFrame:
    """(_row, one sum for each of ``names``) for every row of ``docs``.

    ``docs`` holds the row number and ``data``. ``values`` holds every term that
    occurs, with ``n`` and the columns ``names``, and should be cheap to read
    twice (written or checkpointed). Rows without terms get zero.
    """
    return add_rare(frequent_sums(docs, split, frequent_terms(values, names), len(names)), values,
                    names)


def frequent_sums(docs: DataFrame, split: Split, frequent: dict[bytes, tuple],
                  width: int) -> DataFrame:
    """Look up the terms of each row of ``docs``; see :func:`add_rare` for the result."""
    common = docs.sparkSession.sparkContext.broadcast((
        pa.array([*frequent], pa.binary()), np.array([*frequent.values()], "f8").reshape(-1, width)))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, values = common.value
        for batch in slices(batches):
            lists = split(batch["data"])
            texts = pc.list_parent_indices(lists).to_numpy()
            found = lists.flatten().dictionary_encode()
            terms, numbers = found.dictionary, found.indices.to_numpy()
            places = pc.fill_null(pc.index_in(terms, known), -1).to_numpy()[numbers]
            common_ones = places >= 0

            sums = np.stack([np.bincount(texts[common_ones], column[places[common_ones]],
                                         batch.num_rows) for column in values.T], axis=1)
            rows = batch[ROW]
            yield pa.record_batch(
                [rows, rows.cast(pa.string()).cast(pa.binary()), pa.nulls(len(rows), pa.int64()),
                 pa.array([*sums], pa.list_(pa.float64()))], names=names)

            further = texts[~common_ones] * len(terms) + numbers[~common_ones]
            further, times = np.unique(further, return_counts=True)
            texts, numbers = np.divmod(further, max(1, len(terms)))
            yield pa.record_batch(
                [rows.take(pa.array(texts)), terms.take(pa.array(numbers)), pa.array(times),
                 pa.nulls(len(times), pa.list_(pa.float64()))], names=names)

    names = [ROW, "term", "times", "sums"]
    return docs.select(ROW, "data").mapInArrow(
        look_up, f"{ROW} bigint, term binary, times bigint, sums array<double>")


def add_rare(found: DataFrame, values: DataFrame, names: list[str]) -> DataFrame:
    """Join the terms that tasks could not look up, and add up each row's sums.

    ``found`` has one line per row with the sums of its frequent terms
    (``times`` is NULL, and ``term`` only spreads the lines over the tasks) and
    one per further term with how many ``times`` it occurs.
    """
    found, values = found.alias("f"), values.select("term", *names).alias("v")
    joined = found.join(values, (F.col("f.term") == F.col("v.term"))
                        & F.col("f.times").isNotNull(), "left")
    return joined.groupBy(f"f.{ROW}").agg(*(
        F.sum(F.coalesce(F.col("f.sums")[i], F.col("f.times") * F.col(f"v.{c}"), F.lit(0.0)))
        .alias(c) for i, c in enumerate(names)))
