"""Company-listing jobs over raw CSV lines (``listing_csv_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercata.operators import listing as ops
from mercata.sources import files
from mercata.sources.tables import read_table
from mercata.workspace import run_dir


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_csv_lines")


def listing_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.parse_lines(_lines(spark, data_dir))


def listing_csv_to_parquet(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Convert the listing lines to uncompressed, typed Parquet and read the files back."""
    out = out_dir or f"{run_dir(spark, 'listing-parquet')}/listing"
    files.write_parquet(ops.parse_lines(_lines(spark, data_dir)), out, compression="none")
    return spark.read.parquet(out)
