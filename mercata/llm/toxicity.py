"""Toxic documents and the sentences that make them so, learnt from document labels.

A document is a bag of sentences. Each sentence has a probability of its own, and
the document is toxic if any of them is: noisy-or, 1 - prod(1 - p). Training
adjusts the sentence scores until the documents' labels come out, so no sentence
needs a label, and the offending sentences can be located afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercata.llm.rows import slices, utf8

#: Labelled documents that a model is fitted on at most, and their longest text in bytes.
SAMPLE_ROWS = 8_000
SAMPLE_BYTES = 16_000

#: Weights of a model; features are hashed to them.
WEIGHTS = 1 << 18

#: Longest slope that training follows in one step.
STEEPEST = 0.05

#: What each byte of a text counts as: the ends of sentences as line ends, ASCII letters in lower
#: case, further letters as they are, and all else as spaces. Lengths stay as they are.
_FOLDED = bytes(10 if b in b".!?\n" else b if b > 127 or chr(b).isalpha() else 32
                for b in bytes(range(256)).lower())


@dataclass
class _Sentences:
    """The sentences of several texts and the distinct words of each."""

    texts: np.ndarray  #: the text, start and length of each sentence
    starts: np.ndarray
    lengths: np.ndarray
    words: list[bytes]  #: the distinct words of all
    pairs: tuple[np.ndarray, np.ndarray]  #: sentences and their words, by number


def _distinct(numbers: np.ndarray) -> np.ndarray:
    """Each number once, in order; sorting is several times faster here than ``np.unique``."""
    numbers = np.sort(numbers, axis=None)
    return numbers[np.diff(numbers, prepend=-1) > 0]


def _sentences(texts: list[bytes]) -> _Sentences:
    lists = pc.split_pattern(pa.array([t.translate(_FOLDED) for t in texts], pa.binary()), b"\n")
    owners, parts = pc.list_parent_indices(lists).to_numpy(), lists.flatten()
    lengths = pc.binary_length(parts).to_numpy().astype("i8")
    starts = np.cumsum(lengths + 1) - lengths - 1
    starts -= starts[lists.offsets.to_numpy()[owners]]
    there = lengths > 0

    lists = pc.split_pattern(parts.filter(pa.array(there)), b" ")
    words = lists.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    found = words.filter(real).dictionary_encode()
    among = pc.list_parent_indices(lists).filter(real).to_numpy()
    pairs = _distinct(among * len(found.dictionary) + found.indices.to_numpy())
    return _Sentences(owners[there], starts[there], lengths[there],
                      found.dictionary.to_numpy(zero_copy_only=False).tolist(),
                      np.divmod(pairs, max(1, len(found.dictionary))))


def _features(words: list[bytes]) -> np.ndarray:
    """Three features of each word: itself and, so that unseen forms count too, its first and last
    letters. Short words have only the first; the others are ``WEIGHTS``, which has no weight."""
    from xxhash import xxh32_intdigest

    features = np.full((3, len(words)), WEIGHTS)
    long = [i for i, word in enumerate(words) if len(word) > 6]
    features[0] = [xxh32_intdigest(word) % WEIGHTS for word in words]
    features[1, long] = [xxh32_intdigest(b"<" + words[i][:6]) % WEIGHTS for i in long]
    features[2, long] = [xxh32_intdigest(words[i][-6:] + b">") % WEIGHTS for i in long]
    return features


@dataclass
class SentenceModel:
    """Log-odds of a sentence: ``bias`` plus the weights of its distinct words."""

    weights: np.ndarray
    bias: float


def fit(texts: list[bytes], toxic: list[int], *, steps: int = 200, rate: float = 2.0,
        decay: float = 1e-5, toxic_weight: float = 3.0, least_texts: int = 5) -> SentenceModel:
    """Fit a model on documents held in memory; labels are 0 or 1.

    Plain gradient steps let features grow with the number of texts that they explain,
    so the model learns what toxic texts share before it learns single texts by heart.
    Features in fewer than ``least_texts`` texts are left out. Toxic texts, which are
    rare, weigh more. Without documents of both kinds all sentences get the same odds.
    """
    found = _sentences(texts)
    owners, n_words, (sentences, words) = found.texts, len(found.words), found.pairs
    weights, bias = np.zeros(WEIGHTS), -5.0
    labels = np.array(toxic, dtype=bool)
    if not labels.any() or labels.all() or not n_words:
        return SentenceModel(weights, bias if not labels.any() else 0.0)
    features = _features(found.words)
    docs, held = np.divmod(_distinct(owners[sentences] * n_words + words), n_words)
    times = np.bincount(_distinct(features[:, held] * len(texts) + docs) // len(texts))
    common = (times[features] >= least_texts) & (features < WEIGHTS)
    features, places = features[common], np.nonzero(common)[1]
    value = np.append(weights, bias)
    speed = np.zeros_like(value)
    for _ in range(steps):
        of_words = np.bincount(places, value[features], n_words)
        odds = value[-1] + np.bincount(sentences, of_words[words], len(owners))
        none = np.bincount(owners, np.logaddexp(0, odds), len(texts))  # -log of "no sentence is"
        pull = np.where(labels, -toxic_weight / np.expm1(np.maximum(none, 1e-3)), 1.0)
        pull = pull[owners] / (1 + np.exp(-odds))
        of_words = np.bincount(words, pull[sentences], n_words)
        slope = np.append(np.bincount(features, of_words[places], WEIGHTS), pull.sum())
        slope = slope / len(texts) + decay * np.append(value[:-1], 0)
        # Words that are in nearly all sentences would otherwise make the steps overshoot.
        speed = 0.9 * speed + slope * min(1, STEEPEST / np.linalg.norm(slope))
        value -= rate * speed
    return SentenceModel(value[:-1], float(value[-1]))


def fit_on_labels(docs: DataFrame, labels: DataFrame, *, rows: int = SAMPLE_ROWS,
                  longest: int = SAMPLE_BYTES) -> SentenceModel:
    """Fit a model on at most ``rows`` labelled documents of at most ``longest`` bytes.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values are ignored). The
    sample is chosen by a hash of the id, so it is the same in every run. It is the
    only thing that the model sees of the corpus, and it fits in the driver's memory.
    """
    chosen = (labels.where("toxic in (0, 1) and doc_id is not null")
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = (docs.select("doc_id", utf8().alias("data")).where(F.octet_length("data") <= longest)
              .join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "data").limit(rows)
              .select("data", "toxic").toArrow())
    return fit(sample["data"].to_pylist(), sample["toxic"].to_pylist())


def score_toxicity(docs: DataFrame, model: SentenceModel) -> DataFrame:
    """(doc_id, score, offending) for every row of ``docs``, from its text alone.

    ``score`` is the noisy-or over all sentences. ``offending`` lists the sentences
    that are toxic rather than not, each with its ``start`` and ``length`` in the
    UTF-8 text and its ``score``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A NULL or empty
    text has no sentences and scores 0. Every row is scored by itself.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = sent.value
        weights = np.append(weights, 0.0)
        for batch in slices(batches, 4 << 20):
            found = _sentences(batch["data"].to_pylist())
            sentences, words = found.pairs
            of_words = weights[_features(found.words)].sum(axis=0)
            odds = bias + np.bincount(sentences, of_words[words], len(found.texts))
            none = np.bincount(found.texts, np.logaddexp(0, odds), batch.num_rows)
            toxic = odds > 0
            each = np.bincount(found.texts[toxic], minlength=batch.num_rows)
            offending = pa.StructArray.from_arrays(
                [found.starts[toxic], found.lengths[toxic], 1 / (1 + np.exp(-odds[toxic]))],
                fields=[*places.value_type])
            yield pa.record_batch(
                [batch["doc_id"], pa.array(-np.expm1(-none)),
                 pa.ListArray.from_arrays(np.append(0, np.cumsum(each)), offending, type=places)],
                names=["doc_id", "score", "offending"])

    places = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()),
                                 ("score", pa.float64())]))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("data")).mapInArrow(
        score, "doc_id bigint, score double, "
               "offending array<struct<start: bigint, length: bigint, score: double>>")
