"""Small helpers that several text operators share."""

from __future__ import annotations

import gc
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercata.workspace import run_dir

#: Column that tells rows apart, even rows that repeat a document id.
ROW = "_row"


#: How many partitions Spark aims for when it splits small tables.
_SPLITS = "spark.sql.files.minPartitionNum"


def _keep_splits(spark: SparkSession) -> None:
    """Fix the number that file splits are sized by, unless the session has it set.

    Without the setting it is the number of cores at the time of each read.
    """
    if spark.conf.get(_SPLITS, None) is None:
        spark.conf.set(_SPLITS, str(spark.sparkContext.defaultParallelism))


def with_rows(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of ``docs`` plus a row number that is unique within ``docs``.

    The number is made of the partition and the place in it, so it needs no
    shuffle, and a task that runs again after a lost executor makes the same
    numbers from the same input split. Files are split alike in every read, however
    many cores join or leave in between.
    """
    _keep_splits(docs.sparkSession)
    return docs.select(*columns, F.monotonically_increasing_id().alias(ROW))


def whole_rows(docs: DataFrame, *columns: str | Column) -> DataFrame:
    """Like :func:`with_rows`, with all of a row's own columns together in ``own``.

    There they can't clash with the names of columns that are added on the way.
    """
    return with_rows(docs, F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("own"),
                     *columns)


def once(value: Column) -> Column:
    """``value``, kept from being worked out again by each filter that uses it.

    A filter on a computed column is otherwise moved below it together with a copy of
    its definition, and of all that this is made of. Columns that depend on a row's
    number stay where they are.
    """
    return F.when(F.monotonically_increasing_id() >= 0, value)


def utf8(text: str = "text") -> Column:
    """The UTF-8 bytes of a text column; NULL counts as the empty text."""
    return F.encode(F.coalesce(F.col(text).cast("string"), F.lit("")), "UTF-8")


def slices(batches: Iterable[pa.RecordBatch], max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``max_bytes`` or a single row.

    Long texts then never meet in one Python list, so a worker's memory
    follows the longest text and not the number of rows in a batch.
    """
    for batch in batches:
        rows = max(1, int(batch.num_rows * max_bytes / max(1, batch.nbytes)))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


#: Most bytes of a table that are sent to every task.
BROADCAST_BYTES = 32 << 20


def _bytes(field: T.StructField) -> Column:
    """About how many bytes a row's value takes."""
    column = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(column), F.lit(0)) + 8
    if isinstance(field.dataType, T.ArrayType):
        return F.greatest(F.size(column), F.lit(0)) * 8 + 8
    return F.lit(8)


def sized(small: DataFrame) -> DataFrame:
    """Mark a materialised table for broadcasting if it is small enough.

    Its rows hold numbers, texts and arrays of numbers. A larger one is joined by a shuffle.
    """
    row = sum((_bytes(field) for field in small.schema), F.lit(16))
    total = small.agg(F.sum(row.cast("long")).alias("bytes")).first()["bytes"] or 0
    return F.broadcast(small) if total <= BROADCAST_BYTES else small


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    For intermediate results that are large: unlike a checkpoint they are compressed.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files that no table in use needs any more.

    It does so once the garbage collector of its driver finds them unused, and that one
    has to wait for Python's, which still holds the tables of finished steps. A job that
    writes much in many steps would fill the executors' disks before that happens.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
