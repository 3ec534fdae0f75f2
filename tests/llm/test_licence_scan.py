"""Licence notices against plain searches of every place, on made-up texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from mercata.llm import licence_scan
from mercata.llm.licence_scan import PHRASES, SHARE, SLACK, TEMPLATES

OTHER = "a walk along the river of the free".split()


def _labels(spark, texts: list[str | None]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r.labels for r in licence_scan.scan_licences(docs).orderBy("doc_id").collect()]


def test_each_notice_is_found_alone_and_with_small_changes(spark):
    texts = [text for _, text, _ in TEMPLATES]
    inside = [f"{' '.join(OTHER)} {text}, {' '.join(OTHER)}".upper() for text in texts]
    got = _labels(spark, texts + inside + [" ".join(OTHER)] * 30)
    assert got == 2 * [label for label, *_ in TEMPLATES] + [""] * 30


def test_a_key_phrase_elsewhere_does_not_count(spark):
    (text, key), = [t[1:] for t in TEMPLATES if t[1].startswith("this program is free software")]
    without = text.replace(key, "some other kind of paper")
    assert _labels(spark, [text, without, f"{without} {' '.join(OTHER)} {key}", key, None]) == [
        "gpl", "", "", "", ""]


@pytest.mark.parametrize("seed", [1, 2])
def test_notices_equal_a_search_of_every_place(spark, seed):
    rng = random.Random(seed)

    def piece() -> list[str]:
        words = rng.choice([*TEMPLATES, *((None, phrase) for phrase, _ in PHRASES)])[1].split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = rng.choice(OTHER)
        return words[rng.choice([0, 0, 3]):]

    texts = [" ".join(w for _ in range(rng.randrange(6)) for w in [*piece(), *OTHER[:rng.randrange(4)]])
             for _ in range(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rarity = licence_scan.word_rarity(docs.select(F.split("text", " ").alias("words")))
    found = 0
    for row in licence_scan.scan_licences(docs).collect():
        words = texts[row.doc_id].split()
        starts = [(i, label) for phrase, label in PHRASES for i in range(len(words))
                  if words[i:i + len(phrase.split())] == phrase.split()]
        labels = {label for _, label in starts}
        assert (row.n_words, row.n_base) == (len(words), len(starts))
        assert (row.first_word, row.last_word) == (
            (min(starts)[0], max(starts)[0]) if starts else (None, None))
        assert row.base_labels == ",".join(sorted(labels))
        for label, text, key in TEMPLATES:
            places, _ = licence_scan._postings(text, rarity)
            at = len(re.split(rf"\b{key}\b", text)[0].split())
            for start in range(-len(text.split()), len(words)):
                kept = sum(0 <= start + i < len(words) and words[start + i] == w for w, i in places)
                first = max(start + at - SLACK, 0)
                near = words[first:first + len(key.split()) + 2 * SLACK]
                if kept >= SHARE * len(places) and f" {key} " in f" {' '.join(near)} ":
                    labels.add(label)
        assert row.labels == ",".join(sorted(labels))
        found += len(labels)
    assert found > 150
