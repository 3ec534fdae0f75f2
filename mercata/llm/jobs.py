"""The text operators applied to the tables of a data folder.

Each function takes a Spark session and the folder and returns one result. The
tokenizer files are looked for in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercata.llm.best_fit_packing import pack_best_fit
from mercata.llm.binary_packing import pack_by_binary_length
from mercata.llm.decontamination import contaminated_passages
from mercata.llm.html_wrappers import extract_main_text
from mercata.llm.importance_resampling import importance_ranks
from mercata.llm.licence_scan import scan_licences
from mercata.llm.line_dedup import drop_repeated_lines
from mercata.llm.ppm import score_texts
from mercata.llm.quality_rules import ledger, passes
from mercata.llm.rows import ROW
from mercata.llm.simhash import near_duplicates
from mercata.llm.token_counts import token_counts
from mercata.llm.toxicity import fit_on_labels, score_toxicity
from mercata.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(doc_id: str = "doc_id") -> Column:
    """One of five folds, the same for a document in every table."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def byte_context_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is under a model learnt from four fifths of them."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text",
                                                         (_fold() != 1).alias("learn"))
    return score_texts(docs).select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens",
                                    "n_known", "train_tokens", "base_score", "score")


def binary_packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the sequences, with a checksum of its ids."""
    pieces = pack_by_binary_length(read_table(spark, sf_dir, "documents"),
                                   tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", F.lit(0).cast("long").alias("offset"),
                         "bucket")


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the lines that other documents or earlier lines repeat taken out."""
    return drop_repeated_lines(read_table(spark, sf_dir, "documents"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 4,096."""
    return token_counts(read_table(spark, sf_dir, "documents"),
                        tokenizer_path("piece_bpe_32k.model"))


def licence_notices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return scan_licences(read_table(spark, sf_dir, "documents"))


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of benchmark items in the documents; documents without one give no row."""
    return contaminated_passages(read_table(spark, sf_dir, "documents"),
                                 read_table(spark, sf_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_on_labels(docs, read_table(spark, sf_dir, "labels").where(_fold() != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (_fold() == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def best_fit_packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as rows of 2,048 token ids with segment bounds and position resets."""
    return pack_best_fit(read_table(spark, sf_dir, "documents"),
                         tokenizer_path("byte_bpe_50k.tiktoken"))


def quality_rule_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements of every document, the rules that it fails and whether it is kept."""
    entries = ledger(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    kept = passes("strict")
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                          "n_repeat_words", (~passes("base")).alias("base_failed"),
                          kept.alias("kept"), "failures")


def fingerprint_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in two bits or fewer."""
    return near_duplicates(read_table(spark, sf_dir, "documents"), words=3, max_bits=2)


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark's texts, and the quarter that is drawn by it."""
    return importance_ranks(read_table(spark, sf_dir, "documents"),
                            read_table(spark, sf_dir, "benchmark")).drop(ROW)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))
