"""Put log events that span several lines back together, however the files are cut up.

Spark reads a large file in blocks, each in a task of its own, and an event may begin in
one block and go on in the next. Events are therefore numbered by the lines that start
one: first within each block, then with the starts of all blocks before it. A block's
first lines take the number of the last event before it, wherever that began.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The text of a line, and the path that its folder is named for.
_LINE_SCHEMA = "value string, path string"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """(path, value, file, block, place) for the lines of text files under ``path=.../`` folders.

    Only a line feed ends a line. ``place`` rises within a block.
    """
    return (spark.read.schema(_LINE_SCHEMA).option("lineSep", "\n").text(folder)
            .select("path", "value", F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("place")))


def assemble_events(lines: DataFrame) -> DataFrame:
    """(path, first_line, lines, event) for lines as :func:`read_lines` gives them.

    A line that starts with a space or tab goes on with the event before it; any other,
    also an empty one, starts an event, and so does the first line of a file. ``lines`` is
    used twice and must have been written or checkpointed, because blocks can differ from
    read to read.
    """
    starts = (~F.substring("value", 1, 1).isin(" ", "\t")).cast("int")
    blocks = lines.groupBy("file", "block").agg(F.count("*").alias("n"), F.sum(starts).alias("s"))
    earlier = (Window.partitionBy("file").orderBy("block")
               .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("file", "block", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(
        f"{c}_before") for c in ("n", "s")))
    so_far = Window.partitionBy("file", "block").orderBy("place")
    numbered = (lines.select("*", F.row_number().over(so_far).alias("nth"),
                             F.sum(starts).over(so_far).alias("started"))
                .join(blocks, ["file", "block"])
                .select("path", "file", (F.col("n_before") + F.col("nth")).alias("line_no"), "value",
                        (F.col("s_before") + F.col("started")).alias("number")))
    parts = F.sort_array(F.collect_list(F.struct("line_no", "value")))
    return (numbered.groupBy("path", "file", "number").agg(parts.alias("parts"))
            .select("path", F.col("parts")[0]["line_no"].alias("first_line"),
                    F.size("parts").cast("long").alias("lines"),
                    F.array_join(F.col("parts.value"), "\n").alias("event")))
