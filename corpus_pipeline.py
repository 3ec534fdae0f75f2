"""From raw documents to packed training sequences, one stage after another.

Each stage takes what the one before it kept, written as Parquet in the shared
folder, so that a failed stage can start again from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercata.llm.binary_packing import pack_by_binary_length
from mercata.llm.decontamination import without_contaminated
from mercata.llm.jobs import tokenizer_path
from mercata.llm.line_dedup import drop_repeated_lines
from mercata.llm.quality_rules import ledger, passes
from mercata.llm.rows import stored
from mercata.llm.simhash import one_of_each_group
from mercata.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the strict quality policy."""
    return ledger(docs).where(passes("strict")).select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat earlier ones."""
    return drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in two bits or fewer."""
    return one_of_each_group(docs, words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences whose lengths are powers of two, with their token ids."""
    return pack_by_binary_length(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_lines),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder; returns the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
