"""Count the tokens of every document without making token ids for it.

No piece of the SentencePiece vocabulary goes on after a space: a space can only
begin a piece. A text can therefore be cut before each run of spaces, and the
parts ("pre-tokens") give the same pieces alone as in the text. Each distinct
pre-token is run through the tokenizer once and the counts are summed over the
documents' pre-token frequencies.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.llm.rows import ROW, slices, utf8, with_rows
from mercata.llm.terms import count_terms, frequent_sums, frequent_terms
from mercata.workspace import cut_lineage

#: The tokenizer's own mark for a space; in a text it counts as one.
_SPACE_MARK = "▁".encode()
#: Times that a task must see a pre-token for it to count as frequent there.
SEEN = 4


def pre_tokens(texts: pa.Array) -> pa.ListArray:
    """Cut texts before each run of spaces; each part comes without its first space.

    The tokenizer puts a space before every text, so the first part has one too. Further
    spaces of a run stay with the part that follows, as the tokenizer's marks.
    """
    texts = pc.replace_substring(texts, _SPACE_MARK, b" ")
    texts = pc.replace_substring_regex(texts, b"^ ", _SPACE_MARK)
    texts = pc.replace_substring(texts, b"  ", b" " + _SPACE_MARK)
    texts = pc.replace_substring(texts, _SPACE_MARK + b" ", _SPACE_MARK * 2)
    return pc.split_pattern(pc.if_else(pc.equal(texts, b""), None, texts), b" ")


def read_model(path: str) -> bytes:
    """The content of a SentencePiece model whose pieces can be counted word by word.

    Raises ``ValueError`` for a model in which a piece goes on after a space or
    that rewrites texts before it cuts them, as counts could then not be summed.
    """
    from sentencepiece import sentencepiece_model_pb2 as model_pb2

    with open(path, "rb") as f:
        proto = f.read()
    model = model_pb2.ModelProto.FromString(proto)
    rules = model.normalizer_spec
    if (rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix
            or any(re.search("[^▁]▁", p.piece) for p in model.pieces)):
        raise ValueError(f"{path}: pieces of this model can't be counted word by word")
    return proto


def _counter(proto: bytes) -> Callable[[list[bytes]], list[int]]:
    """A function from pre-tokens to their numbers of pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_proto=proto)
    # The leading "a" is one piece of its own, so that an empty pre-token has its space too.
    return lambda terms: [len(ids) - 1 for ids in model.encode(
        ["a " + term.decode() for term in terms], num_threads=1)]


def frequent_pieces(rows: DataFrame, proto: bytes) -> dict[bytes, tuple]:
    """The pieces of the most frequent pre-tokens."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _counter(proto)
        for batch in slices(batches, 1 << 20):
            found = pa.array(pieces(batch["term"].to_pylist()), pa.float64())
            yield pa.record_batch([batch["term"], batch["n"], found], names=["term", "n", "pieces"])

    terms = count_terms(rows, pre_tokens, least=SEEN).select("term", "n")
    return frequent_terms(cut_lineage(terms.mapInArrow(
        count, "term binary, n bigint, pieces double")), ["pieces"])


def all_pieces(found: DataFrame, proto: bytes) -> DataFrame:
    """(_row, pieces) for the looked-up pieces of each text and for its further pre-tokens.

    Those are sorted on their way, so that equal ones come together and each is run through
    the tokenizer once, however many texts hold it.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, last, known = _counter(proto), None, 0
        for batch in slices(batches, 1 << 20):
            further = batch["times"].is_valid()
            done = batch.filter(pc.invert(further))
            yield done.select([ROW, "pieces"])
            batch = batch.filter(further)
            found = batch["term"].dictionary_encode()
            terms = found.dictionary.to_numpy(zero_copy_only=False).tolist()
            numbers = [known] if terms[:1] == [last] else []
            numbers += pieces(terms[len(numbers):])
            if terms:
                last, known = terms[-1], numbers[-1]
            total = np.array(numbers, "f8")[found.indices.to_numpy()] * batch["times"].to_numpy()
            yield pa.record_batch([batch[ROW], pa.array(total)], names=[ROW, "pieces"])

    return (found.select("term", ROW, "times", F.col("sums")[0].alias("pieces")).repartition("term")
            .sortWithinPartitions("term").mapInArrow(count, f"{ROW} bigint, pieces double"))


def token_counts(docs: DataFrame, model_path: str, *, limit: int = 4096) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A NULL or
    empty text has no bytes and no tokens. Rows that repeat a ``doc_id``, or have
    none, are counted each by itself. An empty table gives an empty result.
    """
    proto = read_model(model_path)
    rows = with_rows(docs, "doc_id", "text").select(
        ROW, "doc_id", utf8().alias("data"), F.lit(True).alias("learn"))
    found = frequent_sums(rows, pre_tokens, frequent_pieces(rows, proto), 1)
    totals = all_pieces(found, proto).groupBy(ROW).agg(F.sum("pieces").alias("pieces"))
    n_tokens = F.col("pieces").cast("long")
    return (rows.select(ROW, "doc_id", F.octet_length("data").cast("long").alias("n_bytes"))
            .join(totals, ROW)
            .select("doc_id", "n_bytes", n_tokens.alias("n_tokens"),
                    (n_tokens > limit).alias("over_limit")))
