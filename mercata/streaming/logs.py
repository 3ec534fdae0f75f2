"""Collection of spooled web-server logs into central text storage.

Spooled files are read as a stream: the checkpoint remembers which files
were taken, so each file is collected exactly once and a restart skips what
is already stored. Each event (one log line) is tagged with the collecting
host and its ingest time. The central store holds only the lines, as
uncompressed text with at most ``max_lines_per_file`` lines per file; the
tagged events are kept beside it as Parquet so collections can be audited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mercata.operators.logs import with_ingest_headers
from mercata.sources.files import write_text_lines
from mercata.sources.tables import ANY_AGE

LINES_PER_FILE = 10_000


def spool_text_stream(spark: SparkSession, spool_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Text files dropped into ``spool_dir`` as a stream of ``(path, line)`` events."""
    reader = spark.readStream.format("text").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(spool_dir).selectExpr("_metadata.file_path AS path", "value AS line")


def collect(events: DataFrame, host: str, store_dir: str, checkpoint: str,
            max_lines_per_file: int = LINES_PER_FILE,
            trigger: dict | None = None) -> StreamingQuery:
    """Start collecting a stream of ``(path, line)`` events into ``store_dir``.

    ``store_dir/lines`` receives the text; ``store_dir/events`` the tagged
    events ``(path, line, host, ingest_time)``. Each micro-batch writes both
    under its batch id, so a replayed batch replaces what it wrote.
    """
    tagged = with_ingest_headers(events.select("path", "line"), host)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_text_lines(batch, f"{store_dir}/lines/batch={batch_id}",
                             max_records_per_file=max_lines_per_file, mode="overwrite")
            (batch.write.mode("overwrite")
             .parquet(f"{store_dir}/events/batch={batch_id}"))
        finally:
            batch.unpersist()

    writer = (tagged.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(write)
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def read_collected(spark: SparkSession, store_dir: str) -> DataFrame:
    """Every event collected so far, with its headers."""
    return spark.read.parquet(f"{store_dir}/events").drop("batch")
