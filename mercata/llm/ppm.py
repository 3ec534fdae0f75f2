"""Score texts with prediction by partial matching over bytes.

The model is a trie of byte contexts, held as a table of grams: a context of up to
``ORDER`` bytes and the byte after it, with how often they occur in the texts that
the model learns from. A byte is predicted from its longest context. If it never
followed there, the model pays for an escape and tries the context one byte
shorter, from which the bytes that the longer one has seen are excluded.

Each distinct gram gets its code length once; texts then add up those of their own
grams. Texts are seen as lower-case words with one space between them and an end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.llm.rows import ROW, slices, utf8, with_rows
from mercata.llm.terms import add_rare, count_terms, frequent_terms, one_by_one
from mercata.workspace import cut_lineage

#: Bytes of context. A gram of one byte more must leave room for a mark in 64 bits.
ORDER = 5

#: The end of a text, which is also what stands before its start. Never part of a word.
END = b"\n"

#: Most grams that are sent to every task.
FREQUENT_GRAMS = 1 << 20

#: Distinct grams that a task counts before it hands them on.
_HELD = 2_000_000


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All grams of some texts of words, and where each text's grams start."""
    raw = np.frombuffer(b"".join(END * ORDER + text + END for text in texts), "u1").astype("i8")
    lengths = np.array([len(text) + 1 for text in texts])
    ends = np.cumsum(lengths + ORDER)
    packed = np.zeros(len(raw) - ORDER, "i8")
    for i in range(ORDER + 1):
        packed = packed << 8 | raw[i:len(raw) - ORDER + i]
    # A text's grams end in its own bytes; those that end in the next text's lead are not its own.
    own = np.ones(len(packed), bool)
    for end in ends[:-1]:
        own[end - ORDER:end] = False
    return packed[own], np.append(0, np.cumsum(lengths))[:-1]


def _normal(data: bytes) -> bytes:
    return b" ".join(data.lower().split())


def count_grams(docs: DataFrame) -> DataFrame:
    """(gram, n, n_learnt) over ``docs`` with ``data`` and ``learn``, counted before shuffling."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def merged() -> tuple:
            grams, places = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
            return grams, *(np.bincount(places, np.concatenate([h[i] for h in held]), len(grams))
                            for i in (1, 2))

        def out(grams, n, learnt) -> Iterator[pa.RecordBatch]:
            for i in range(0, len(grams), 100_000):
                yield pa.record_batch([grams[i:i + 100_000], n[i:i + 100_000].astype("i8"),
                                       learnt[i:i + 100_000].astype("i8")],
                                      names=["gram", "n", "n_learnt"])

        for batch in slices(batches, 4 << 20):
            learn = np.array(batch["learn"].to_pylist(), bool)
            texts = [_normal(data) for data in batch["data"].to_pylist()]
            for kind in (True, False):
                if some := [t for t, x in zip(texts, learn) if x == kind]:
                    grams, n = np.unique(_grams(some)[0], return_counts=True)
                    held.append((grams, n, n * kind))
            held = [merged()]
            if len(held[0][0]) > _HELD:
                yield from out(*held.pop())
        if held:
            yield from out(*held.pop())

    return (docs.select("data", "learn").mapInArrow(count, "gram bigint, n bigint, n_learnt bigint")
            .groupBy("gram").agg(F.sum("n").alias("n"), F.sum("n_learnt").alias("n_learnt")))


def code_lengths(grams: DataFrame) -> DataFrame:
    """(gram, n, code): log10 of the probability of each gram's last byte after the others.

    ``grams`` has ``gram``, ``n`` and ``n_learnt`` and should be cheap to read more than
    once. A byte seen n times in a context of total t has probability (n - 1/2) / t, and
    an escape has what is left, half the number of distinct bytes over t.
    """
    def key(gram, length):  # the last bytes of a gram behind a mark that tells their number
        return gram.bitwiseAND(F.lit((1 << 8 * length) - 1)).bitwiseOR(F.lit(1 << 8 * length))

    levels = F.explode(F.array(*(F.struct(F.lit(k).alias("level"), key(F.col("gram"), k + 1)
                                          .alias("node")) for k in range(ORDER + 1)))).alias("x")
    nodes = cut_lineage(
        grams.where("n_learnt > 0").select("n_learnt", levels)
        .groupBy("x.level", "x.node").agg(F.sum("n_learnt").alias("times"))
        .withColumn("context", F.shiftright("node", 8)))

    # What a context leaves to the next shorter one: its bytes don't count there any more.
    shorter = F.when(F.col("level") > 0, F.expr(
        "element_at(array(" + ", ".join(
            f"(node & {(1 << 8 * k) - 1}L) | {1 << 8 * k}L" for k in range(1, ORDER + 1))
        + "), level)"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("times").alias("parent_times"))
    contexts = (nodes.withColumn("parent", shorter).join(parents, "parent", "left")
                .groupBy("context", "level")
                .agg(F.sum("times").alias("total"), F.count("*").alias("kinds"),
                     F.sum("parent_times").alias("excluded")))
    contexts = cut_lineage(contexts)
    above = contexts.select(F.col("context").alias("above"), F.col("total").alias("above_total"),
                            F.col("kinds").alias("above_kinds"))
    up = F.when(F.col("level") > 0, F.expr(
        "element_at(array(" + ", ".join(
            f"(context & {(1 << 8 * k) - 1}L) | {1 << 8 * k}L" for k in range(ORDER)) + "), level)"))
    contexts = cut_lineage(
        contexts.withColumn("above", up).join(above, "above", "left").select(
            "context", "total", "kinds",
            # Below the empty context all bytes not seen at all are equally likely.
            F.when(F.col("level") > 0, F.col("above_total") - F.col("excluded"))
            .otherwise(256 - F.col("kinds")).alias("rest"),
            F.when(F.col("level") > 0, F.col("above_kinds") - F.col("kinds")).otherwise(0)
            .alias("rest_kinds")))

    known = (grams.where("n_learnt > 0")
             .withColumn("context", F.shiftright(key(F.col("gram"), ORDER + 1), 8))
             .join(contexts, "context")
             .select("gram", "n", F.log10((F.col("n_learnt") - 0.5) / F.col("total"))
                     .alias("code")))

    # A gram that was never learnt walks up the trie: one row for each length of its context.
    steps = (grams.where("n_learnt = 0").select("gram", "n", levels)
             .select("gram", "n", "x.level", "x.node",
                     F.shiftright("x.node", 8).alias("context"))
             .join(nodes.select("node", "times"), "node", "left")
             .join(contexts, "context", "left"))
    step = F.struct("level", "times", "total", "kinds", "rest", "rest_kinds")
    walks = steps.groupBy("gram", "n").agg(F.collect_list(step).alias("steps")).withColumns({
        "found": F.expr("coalesce(array_max(transform(filter(steps, s -> s.times is not null), "
                        "s -> s.level)), -1)"),
        "top": F.expr("coalesce(array_max(transform(filter(steps, s -> s.total is not null), "
                      "s -> s.level)), -1)")})
    code = F.expr("""
        case when top < 0 then -log10(256.0) else
        aggregate(steps, 0D, (sum, s) -> sum + case
            when s.level > top or s.level < found then 0D
            else (case when s.level = top and top = found then log10((s.times - 0.5) / s.total)
                       when s.level = top then log10(s.kinds / 2 / s.total) else 0D end)
               + (case when s.level <= found then 0D
                       when s.level > found + 1 then
                           case when s.rest_kinds > 0 then log10(s.rest_kinds / 2 / s.rest)
                                else 0D end
                       when found < 0 then -log10(s.rest)
                       else log10((element_at(filter(steps, t -> t.level = found), 1).times - 0.5)
                                  / s.rest) end) end) end""")
    return known.union(walks.select("gram", "n", code.alias("code")))


def _frequent_table(codes: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent grams and their codes in a table that has one place for each gram.

    Where two grams have the same place the more frequent one gets it, and the other
    is looked up by a join like all rare ones.
    """
    top = codes.orderBy(F.desc("n"), "gram").limit(FREQUENT_GRAMS).select("gram", "code").toArrow()
    grams, values = (top[c].to_numpy()[::-1] for c in ("gram", "code"))
    table, held = np.full(4 * FREQUENT_GRAMS, -1, "i8"), np.zeros(4 * FREQUENT_GRAMS)
    places = _place(grams, len(table))
    table[places] = grams
    held[places] = values
    return table, held


def _place(grams: np.ndarray, size: int) -> np.ndarray:
    mixed = grams.astype("u8") * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(65 - size.bit_length())).astype("i8")


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores of all rows of ``docs`` by a model learnt from the rows where ``learn`` is true.

    ``docs`` has ``doc_id``, ``text`` and ``learn`` (NULL counts as false); other columns
    are ignored. Tokens are the words of a text, split at ASCII white space with A-Z as
    a-z, and one end. Returns ``doc_id``, ``learn``, ``n_tokens``, ``n_known`` (tokens
    that the model learnt), ``train_tokens`` (all that it learnt), ``base_score`` (log10
    probability by smoothed token frequency) and ``score`` (by partial matching).

    A NULL or empty text is the end alone. Rows that repeat a ``doc_id`` count and are
    scored each by itself. Without rows to learn from, all bytes are equally likely.
    ``docs`` is read more than once and must give its rows in the same order each time,
    as files, tables and checkpoints do.
    """
    rows = with_rows(docs, F.col("doc_id"), utf8().alias("data"),
                     F.coalesce("learn", F.lit(False)).alias("learn"))

    words = cut_lineage(count_terms(rows, one_by_one(lambda data: [*data.lower().split(), END])))
    learnt = words.agg(F.sum("n_learnt"), F.sum((F.col("n_learnt") > 0).cast("long"))).first()
    total, kinds = (x or 0 for x in learnt)
    share = (F.col("n_learnt") + 0.5) / (total + 0.5 * (kinds + 1))
    known = (F.col("n_learnt") > 0).cast("double")
    words = words.select("term", "n", F.log10(share).alias("base"), known.alias("known"),
                         F.lit(0.0).alias("code"))
    codes = cut_lineage(code_lengths(cut_lineage(count_grams(rows))))

    spark = docs.sparkSession
    common_words = spark.sparkContext.broadcast(frequent_terms(words, ["base", "known"]))
    common_grams = spark.sparkContext.broadcast(_frequent_table(codes))

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_words, (table, held) = common_words.value, common_grams.value
        for batch in slices(batches, 2 << 20):
            owners, terms, numbers, sums = [], [], [], []
            split = [data.lower().split() for data in batch["data"].to_pylist()]
            grams, starts = _grams([b" ".join(tokens) for tokens in split])
            places = _place(grams, len(table))
            found = table[places] == grams
            code = np.add.reduceat(np.where(found, held[places], 0), starts)
            rare = np.flatnonzero(~found)
            owner = np.searchsorted(starts, rare, "right") - 1
            for row, tokens, value in zip(batch[ROW].to_pylist(), split, code.tolist()):
                base = known = 0.0
                tokens.append(END)
                for word, n in Counter(tokens).items():
                    values = known_words.get(word)
                    if values is None:
                        owners.append(row)
                        terms.append(word)
                        numbers.append(n)
                        sums.append(None)
                    else:
                        base += n * values[0]
                        known += n * values[1]
                owners.append(row)
                terms.append(b"%d" % row)
                numbers.append(None)
                sums.append((base, known, value))
            # A space tells grams from words, which have none.
            owners += batch[ROW].to_numpy()[owner].tolist()
            terms += [b" %d" % gram for gram in grams[rare].tolist()]
            numbers += [1] * len(rare)
            sums += [None] * len(rare)
            yield pa.record_batch(
                [pa.array(owners, pa.int64()), pa.array(terms, pa.binary()),
                 pa.array(numbers, pa.int64()), pa.array(sums, pa.list_(pa.float64()))],
                names=[ROW, "term", "times", "sums"])

    found = rows.select(ROW, "data").mapInArrow(
        look_up, f"{ROW} bigint, term binary, times bigint, sums array<double>")
    zero = F.lit(0.0)
    values = words.select("term", "base", "known", "code").union(codes.select(
        F.concat(F.lit(" "), F.col("gram").cast("string")).cast("binary"), zero, zero, "code"))
    scores = add_rare(found, values, ["base", "known", "code"])
    spaces = F.size(F.split(F.btrim(F.col("data").cast("string"), F.lit(" \t\n\x0b\x0c\r")),
                            r"[ \t-\r]+"))
    n_tokens = F.when(F.btrim(F.col("data").cast("string"), F.lit(" \t\n\x0b\x0c\r")) == "", 1)
    return (rows.select(ROW, "doc_id", "learn",
                        n_tokens.otherwise(spaces + 1).cast("long").alias("n_tokens"))
            .join(scores, ROW)
            .select("doc_id", "learn", "n_tokens", F.round("known").cast("long").alias("n_known"),
                    F.lit(total).cast("long").alias("train_tokens"),
                    F.col("base").alias("base_score"), F.col("code").alias("score")))
