"""Raw input tables, one Parquet dataset per table name under a data folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: How much older than the newest file a new file may be before a stream skips it: without limit.
ANY_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``.

    Column pruning and filter pushdown reach the Parquet scan because the
    DataFrame is only ever narrowed declaratively downstream.
    """
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The Parquet files at ``path``, or None if there is no such path; other errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def stream_table(spark: SparkSession, data_dir: str, name: str, *,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream.

    A table stored as a directory of files is streamed as that directory. A
    file stream needs a directory, so a table stored as one file is streamed
    from its folder with a glob filter on its file name. Files already
    processed are remembered in the query's checkpoint, so a restart never
    reads them twice.
    """
    base = data_dir.rstrip("/")
    path = f"{base}/{name}.parquet"
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = batch.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)
    return reader.parquet(path)
