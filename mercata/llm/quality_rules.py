"""Quality rules as a ledger: judge every text once, decide and compare policies later.

Every rule has a bit. The ledger stores a document's measurements and the bits of
all rules that it fails. A policy is a set of rules under a version name, so a
new policy, or the effect of a single rule, needs no text but only the ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercata.llm.rows import once

#: ASCII white space, which separates words.
SPACE = " \t\n\x0b\x0c\r"

#: Columns that the rules judge by.
MEASUREMENTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

#: Rules in the order of their bits: (name, condition under which a document fails).
RULES = [
    ("few_words", "n_words < 50"),
    ("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    ("many_symbols", "10 * n_symbols > 3 * n_words"),
    ("repeated_lines", "10 * n_dup_lines > 3 * n_lines"),
    ("short_words", "word_chars < 2 * n_words"),
    ("long_words", "word_chars > 20 * n_words"),
]

BASE = ["few_words", "repeated_windows"]

#: Versions of the decision, as the rules that reject a document.
POLICIES = {
    "base": BASE,
    "strict": [name for name, _ in RULES],
}


def rule_bits(names: list[str]) -> int:
    """The bit mask of some rules."""
    bits = {name: 1 << i for i, (name, _) in enumerate(RULES)}
    return sum(bits[name] for name in names)


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with what the rules need to know about ``text``; NULL counts as no text.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters of
    ``#*$%&|<>``), ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an
    earlier one) and ``n_repeat_words`` (words in three-word windows that occur twice
    or more). All of it comes from one row, without a shuffle.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(F.length(trimmed) == 0, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[ \t-\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACE))) > 0)
    counted = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_own"),
                          text.alias("_text"), words.alias("_words"), lines.alias("_lines"))
    windows = F.transform(F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0))),
                          lambda word, i: F.xxhash64(word, F.get("_words", i + 1),
                                                     F.get("_words", i + 2)))
    counted = counted.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length("_text") - F.length(F.regexp_replace("_text", "[#*$%&|<>]+", "")))
        .cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": windows})
    # Equal windows are neighbours once sorted; their places then tell which words they cover.
    ordered = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
        F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    counted = counted.withColumn("_ordered", ordered)
    places = F.sort_array(F.transform(
        F.filter("_ordered", lambda x, k: (
            F.coalesce(F.get("_ordered", k - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get("_ordered", k + 1)["h"] == x["h"], F.lit(False)))),
        lambda x: x["i"]))
    counted = counted.withColumn("_places", places)
    covered = F.aggregate(
        F.transform("_places", lambda i, k: F.least(
            F.lit(3), F.coalesce(F.get("_places", k + 1) - i, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    counted = counted.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
    own = [c for c in docs.columns if c not in MEASUREMENTS and c != "failures"]
    return counted.select(*(F.col(f"_own.`{c}`").alias(c) for c in own), *MEASUREMENTS)


def ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements and ``failures``, the bits of all rules that it fails.

    Other columns stay, but one named like a measurement is replaced. An empty
    text fails ``few_words`` only. Every row is judged by itself.
    """
    failures = F.lit(0).cast("long")
    for name, condition in RULES:
        failures += F.when(F.expr(condition), rule_bits([name])).otherwise(0)
    return measure(docs).withColumn("failures", once(failures))


def passes(policy: str) -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(rule_bits(POLICIES[policy]))) == 0


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy: (rule, n_failed, n_only), from a ledger's bits alone.

    ``n_failed`` documents fail the rule; ``n_only`` fail no other rule of the policy,
    so they would be kept without it. Documents are first counted per set of failed
    rules, so what is shuffled does not grow with the corpus.
    """
    names = POLICIES[policy]
    failed = F.col("failures").bitwiseAND(F.lit(rule_bits(names))).alias("failed")
    sets = entries.groupBy(failed).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"),
                                         F.lit(rule_bits([name])).cast("long").alias("bit"))
                                for name in names))).alias("r")
    return (sets.select("failed", "n", rules).groupBy("r.rule")
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n"))
                       .otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0))
                 .alias("n_only")))
