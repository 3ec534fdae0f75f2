"""The text operators against brute force, on made-up rows that include odd ones."""

from __future__ import annotations

import collections
import itertools
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from mercata.llm import (best_fit_packing, binary_packing, components, decontamination,
                         licence_scan, line_dedup, ppm, quality_rules, simhash, terms,
                         token_counts, toxicity)

SCHEMA = "doc_id long, text string, _row string, term string, n_chars long"
WORDS = ["the", "river", "stone", "über", "walks", "slow,", "light", "of", "green", "door."]


def _text(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n"]) for _ in range(n)).strip()


LONG = _text(1, 60)
#: NULL and empty texts, repeated rows, a row without id, odd white space and a long word.
TEXTS = [(1, LONG), (2, LONG), (3, None), (4, ""), (4, ""), (None, _text(2, 30)), (6, _text(3, 80)),
         (7, " two  spaces\tand a tab \r\n"), (8, "x" * 5000), (9, _text(3, 79) + " end"),
         (10, "<|endoftext|> </s> ▁   \x1c"), (11, _text(5, 3000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash", len(t or "")) for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sorted(rows):
    return sorted(rows, key=repr)


def test_token_counts_are_those_of_the_tokenizer(docs, nothing):
    from sentencepiece import SentencePieceProcessor

    path = _tokenizer("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    got = token_counts.token_counts(docs, path, limit=100)
    expected = [(i, len((t or "").encode()), n := len(model.encode(t or "")), n > 100)
                for i, t in TEXTS]
    assert _sorted(map(tuple, got.collect())) == _sorted(expected)
    assert token_counts.token_counts(nothing, path).count() == 0


def test_parts_of_many_texts_at_once_have_the_tokens_of_each_text():
    from sentencepiece import SentencePieceProcessor

    path, rng = _tokenizer("piece_bpe_32k.model"), random.Random(4)
    model = SentencePieceProcessor(model_file=path)
    pieces = token_counts._counter(token_counts.read_model(path))
    signs = ["a", "bc", " ", "  ", "\n", "é", "▁"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(9))) for _ in range(3000)]
    lists = token_counts.pre_tokens(pa.array([t.encode() for t in texts], pa.binary()))
    for text, parts in zip(texts, lists.to_pylist()):
        assert sum(pieces(parts or [])) == len(model.encode(text)), repr(text)


def test_a_long_word_of_many_texts_counts_in_each(spark):
    """It is too long for the frequent words, and its lines fill several slices of a task."""
    from sentencepiece import SentencePieceProcessor

    path = _tokenizer("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    texts = {i: f"{'stone' * 2000} {i} {'door' * (i % 3)}" for i in range(400)}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs, path).collect()}
    assert got == {i: len(model.encode(t)) for i, t in texts.items()}


def test_terms_are_counted_and_looked_up_text_by_text(spark):
    """Also those of repeated rows, of texts without terms and of rows that are not learnt from."""
    texts = [(1, "a b a", True), (1, "a b a", True), (2, "", True), (3, "b c", False), (4, "c", None)]
    rows = spark.createDataFrame([(i, t.encode(), learn) for i, t, learn in texts],
                                 "_row long, data binary, learn boolean")
    split = terms.one_by_one(bytes.split)
    counts = terms.count_terms(rows.coalesce(1), split)
    assert {(bytes(r.term), r.n, r.n_learnt) for r in counts.collect()} == {
        (b"a", 4, 4), (b"b", 3, 2), (b"c", 2, 0)}
    often = terms.count_terms(rows.coalesce(1), split, least=3)
    assert {bytes(r.term) for r in often.collect()} == {b"a", b"b"}
    for known in ({b"a": (2.0, 0.5)}, {}):
        found = terms.frequent_sums(rows, split, known, 2).collect()
        assert _sorted((r._row, r.sums) for r in found if r.times is None) == _sorted(
            (i, [n * x for x in known.get(b"a", (0.0, 0.0))])
            for i, n in ((1, 2), (1, 2), (2, 0), (3, 0), (4, 0)))
        further = [(1, b"b", 1), (1, b"b", 1), (3, b"b", 1), (3, b"c", 1), (4, b"c", 1)]
        assert _sorted((r._row, bytes(r.term), r.times) for r in found if r.times) == _sorted(
            further + ([] if known else [(1, b"a", 2)] * 2))


def test_binary_packing_gives_back_every_id(docs, nothing):
    import numpy as np
    from tokenizers import Tokenizer

    path = _tokenizer("word_bpe_49k.json")
    model = Tokenizer.from_file(path)
    got = binary_packing.pack_by_binary_length(docs, path, longest=64).collect()
    assert len({r.sequence_id for r in got}) == len(got)
    assert all(r.length == 1 << r.bucket <= 64 and len(r.ids) == 4 * r.length for r in got)
    for doc_id, text in {i: t for i, t in TEXTS if i != 4}.items():
        pieces = sorted((r.start, r.ids) for r in got if r.doc_id == doc_id)
        ids = np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist()
        assert ids == [*model.encode(text or "", add_special_tokens=False).ids, 1]
    assert binary_packing.pack_by_binary_length(nothing, path).count() == 0
    with pytest.raises(ValueError):
        binary_packing.pack_by_binary_length(docs, path, longest=100)


def test_best_fit_packing_round_trip(docs, nothing):
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(_tokenizer("byte_bpe_50k.json"))
    model.encode_special_tokens = True
    path = _tokenizer("byte_bpe_50k.tiktoken")
    got = best_fit_packing.pack_best_fit(docs.where("doc_id <> 4"), path, length=128).collect()
    matrix = best_fit_packing.id_matrix([r.ids for r in got])
    assert matrix.shape == (len(got), 128)
    parts = collections.defaultdict(list)
    for row, r in zip(matrix.tolist(), got):
        assert r.cu_seqlens[0] == 0 and set(row[r.cu_seqlens[-1]:]) <= {50256}
        for a, b, doc_id, start in zip(r.cu_seqlens, r.cu_seqlens[1:], r.doc_ids, r.starts):
            assert r.positions[a:b] == list(range(b - a))
            parts[doc_id].append((start, row[a:b]))
    for doc_id, text in TEXTS:
        if doc_id not in (4, None):
            ids = [i for _, part in sorted(parts[doc_id]) for i in part]
            assert ids == [*model.encode(text or "", add_special_tokens=False).ids, 50256]
    assert best_fit_packing.pack_best_fit(nothing, path).count() == 0


def test_best_fit_takes_the_tightest_room():
    assert best_fit_packing.best_fit_decreasing([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]
    tree = best_fit_packing.RoomTree(10)
    for room in (3, 7, 5):
        tree.add(room, room)
    assert [tree.take(4), tree.take(4), tree.take(4), tree.take(1)] == [(5, 5), (7, 7), None, (3, 3)]


def test_matching_model_is_a_distribution_and_knows_its_texts(spark, docs, nothing):
    learn = docs.withColumn("learn", F.col("doc_id") != 9)
    got = {r.doc_id: r for r in ppm.score_texts(learn).collect()}
    assert got[3].n_tokens == 1 and got[3].n_known == 1
    assert got[1].score == pytest.approx(got[2].score)
    assert got[9].score > -math.log10(256) * len(TEXTS[9][1].encode()) / 4
    # After one context, the probabilities of all bytes add up to one.
    grams = ppm.count_grams(learn.select(F.encode(F.coalesce("text", F.lit("")), "UTF-8")
                                         .alias("data"), F.coalesce("learn", F.lit(False))
                                         .alias("learn"))).where("n_learnt > 0")
    context = int.from_bytes(b"e riv", "big") << 8
    every = spark.range(256).select((F.col("id") + F.lit(context)).alias("gram"))
    codes = ppm.code_lengths(grams.unionByName(
        every.join(grams, "gram", "left_anti").select("gram", F.lit(1).alias("n"),
                                                      F.lit(0).alias("n_learnt"))).checkpoint())
    total = codes.join(every, "gram").agg(F.sum(F.pow(F.lit(10.0), "code"))).first()[0]
    assert total == pytest.approx(1.0, abs=1e-6)
    assert ppm.score_texts(nothing.withColumn("learn", F.lit(True))).count() == 0


def _measured(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    counts = collections.Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))


def test_quality_measures_and_ablations(docs, nothing):
    entries = quality_rules.ledger(docs).checkpoint()
    got = entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words").collect()
    assert _sorted(map(tuple, got)) == _sorted((i, *_measured(t)) for i, t in TEXTS)
    failed = [r.failures & quality_rules.rule_bits(quality_rules.BASE) for r in entries.collect()]
    for r in quality_rules.ablations(entries, "base").collect():
        bit = quality_rules.rule_bits([r.rule])
        assert (r.n_failed, r.n_only) == (sum(f & bit > 0 for f in failed), failed.count(bit))
    assert quality_rules.ledger(nothing).count() == 0


def test_licence_places_and_templates(spark, nothing):
    texts = ["CC BY-NC, cc by nc cc-by-nc 4.0", "x Under the MIT License.", None, "",
             "This program is free software: you can redistribute it and/or modify it under the terms "
             "of the GNU General Public License as published by the Free Software Foundation",
             "a general licence to walk the public river"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:-1] for r in licence_scan.scan_licences(docs).collect()}
    assert got == {0: (11, 3, 0, 6, "cc-by-nc", "cc-by-nc"), 1: (5, 1, 1, 1, "mit", "mit"),
                   2: (0, 0, None, None, "", ""), 3: (0, 0, None, None, "", ""),
                   4: (29, 0, None, None, "", "gpl"), 5: (8, 0, None, None, "", "")}
    assert licence_scan.scan_licences(nothing).count() == 0


def test_every_notice_of_a_file_gets_its_label(spark):
    notices = {label: text for label, text, _ in licence_scan.TEMPLATES}
    three = " -- ".join(notices[label] for label in ("mit", "apache-2", "gpl"))
    every = "\n\n".join(text for _, text, _ in licence_scan.TEMPLATES)
    # The other texts make the words of the notices differ in rarity.
    rows = [three, every, *notices.values(), *["a walk along the river of the free"] * 20]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licence_scan.scan_licences(docs).collect()}
    assert got[0] == "apache-2,gpl,mit"
    assert got[1] == ",".join(sorted(notices))


def test_seeds_find_passages_with_replaced_words(spark, docs, nothing):
    for n in (12, 13):
        for bad in itertools.combinations(range(n), 2):
            assert any(not {at + i for i in mask} & set(bad) for mask in decontamination.MASKS
                       for at in range(n - max(mask)))
    passage = [f"w{i}" for i in range(30)]
    changed = [w if i % 10 != 4 else "other" for i, w in enumerate(passage)]
    items = spark.createDataFrame([(1, " ".join(passage)), (2, None), (None, "a b c d e f")],
                                  "item_id long, text string")
    texts = [(1, "before it " + " ".join(changed) + " after"), (2, " ".join(passage[:8])), (3, None),
             (4, " ".join(passage[20:]) + " and then quite different words follow here")]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    got = decontamination.contaminated_passages(rows, items).collect()
    assert [(r.doc_id, r.item_id) for r in got] == [(1, 1)]
    assert [r.doc_id for r in decontamination.without_contaminated(rows, items)
            .orderBy("doc_id").collect()] == [2, 3, 4]
    assert decontamination.contaminated_passages(nothing, items).count() == 0
    assert decontamination.without_contaminated(docs, items.limit(0)).count() == len(TEXTS)


def test_short_and_unnamed_items_are_found(spark):
    for n in range(1, decontamination.WINDOW + 1):
        for bad in itertools.combinations(range(n), n - math.ceil(decontamination.SHARE * n)):
            assert any(not {at + i for i in mask} & set(bad)
                       for mask in decontamination.masks_for(n) for at in range(n - max(mask)))
    items = spark.createDataFrame(
        [(1, "Paris"), (2, "forty two, exactly"), (3, "one two three four five"), (4, "..."),
         (None, " ".join(f"w{i}" for i in range(20)))], "item_id long, text string")
    texts = ["it is paris again", "about forty two exactly", "forty two or so", "so one two x four five",
             "one two x y five", " ".join(f"w{i}" for i in range(20)), "..."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = decontamination.contaminated_passages(rows, items).collect()
    assert sorted(map(tuple, got)) == [(0, 1, 2, 1, 1), (1, 2, 1, 3, 3), (3, 3, 1, 5, 4)]
    kept = decontamination.without_contaminated(rows, items).collect()
    assert sorted(r.doc_id for r in kept) == [2, 4, 6]


def test_fingerprint_links_in_crowded_keys_are_complete(spark):
    rng = random.Random(4)
    values = {rng.getrandbits(63) for _ in range(50)}
    for center in list(values)[:3]:  # many close ones share keys
        values |= {center ^ (1 << a) ^ (1 << b) for a in range(12) for b in range(12)}
    values = sorted(values)
    frame = spark.createDataFrame([(v,) for v in values], "f long")
    links = simhash.close_fingerprints(frame)
    got = {r.id: r.component for r in components.connected_components(links).collect()}
    assert all((r.a ^ r.b).bit_count() <= 2 for r in links.collect())
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(values, 2):
            if (a ^ b).bit_count() <= 2 and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    assert {v: got.get(v, v) for v in values} == group


def test_near_duplicates_of_odd_rows(docs, nothing):
    got = collections.defaultdict(set)
    for r in simhash.near_duplicates(docs).collect():
        got[r.doc_id].add((r.fingerprint, r.component_id))
    assert {c for i in (3, 4) for c in got[i]} == {("0" * 16, 3)}
    assert {c for _, c in got[1] | got[2]} == {1}
    kept = simhash.one_of_each_group(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert 1 in ids and 2 not in ids and 4 not in ids and None in ids
    assert simhash.near_duplicates(nothing).count() == 0


def test_one_line_of_each_component_stays(spark, nothing):
    line = "the quick brown fox jumps over the lazy dog while the slow river carries green leaves " * 2
    near = line.replace("lazy", "hazy", 1)
    rows = [(1, f"first\n{line}\nshort"), (2, f"{near}\nown words"), (3, line), (4, None), (5, ""),
            (6, "short\nshort"), (None, f"{line}\nno id"), (7, f"{line}\n{line}\nlast")]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows],
                                 "doc_id long, text string, n_chars long").checkpoint()
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: rows[0][1], 2: "own words", 4: None, 5: "", None: "no id", 7: "last"}
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_short_lines_are_compared_too(spark):
    rows = [(1, "Menu\n\nok\nRead more about us"), (2, "menu \n\nnew\n\nRead more about us"),
            (3, "ok\n\n\tMenu")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").checkpoint()
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: rows[0][1], 2: "\nnew\n"}


def test_lines_of_ordinary_length_may_differ_in_a_few_characters(spark):
    line = "the river walks past the old stone bridge and turns towards the harbour"
    rows = [(1, line), (2, line.replace(" and ", " an ")), (3, line.replace("stone", "stome")),
            (4, line.replace("old stone bridge", "new wooden houses"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").checkpoint()
    got = {r.doc_id for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1, 4}


def test_similar_lines_are_found_as_by_comparing_all_pairs(spark):
    # Made-up lines: groups of up to 20 that differ in a few characters.
    rng = random.Random(5)
    lines = set()
    for _ in range(25):
        base = "x" + "".join(rng.choices("abcdefgh ", k=rng.randint(100, 300))) + "x"
        for _ in range(rng.choice([1, 2, 3, 20])):
            places = rng.sample(range(1, len(base) - 1), rng.randint(0, 3))
            lines.add("".join("z" if i in places else c for i, c in enumerate(base)).encode())
    lines = sorted(lines)
    shingles = {line: {line[i:i + 5] for i in range(len(line) - 4)} for line in lines}
    similar = [(a, b) for a, b in itertools.combinations(lines, 2)
               if len(shingles[a] & shingles[b]) >= 0.8 * len(shingles[a] | shingles[b])]

    rows = spark.createDataFrame([(line,) for line in lines], "data binary").repartition(3)
    found = {r.line: r.component for r in line_dedup.line_components(rows).collect()}
    component = {line: found.get(line_dedup._number(line)) for line in lines}
    together = [component[a] is not None and component[a] == component[b] for a, b in similar]
    assert len(similar) > 500 and sum(together) >= 0.9 * len(similar)
    linked = set(itertools.chain(*similar))
    assert all(line in linked for line in lines if component[line] is not None)


def test_lines_of_common_phrases_rarely_share_a_band():
    # Made-up lines of one small vocabulary, as different as sentences of a language are.
    rng = random.Random(3)
    phrases = ["".join(rng.choices("abcdefgh", k=rng.randint(4, 9))) + " " for _ in range(600)]
    lines = ["".join([*rng.choices(phrases[:6], k=20), *rng.choices(phrases, k=40)]).encode()
             for _ in range(2000)]
    assert not line_dedup.are_similar(lines[1:], lines[:-1]).any()
    bands = collections.Counter(line_dedup.signature_bands(lines).ravel().tolist())
    assert sum(n * (n - 1) // 2 for n in bands.values()) < 30


def test_only_buckets_with_several_lines_leave_the_first_step(spark):
    # Made-up lines: unlike ones in several copies, and one near copy.
    rng = random.Random(8)
    lines = ["".join(rng.choices("abcdefgh", k=200)).encode() for _ in range(100)]
    near = lines[0] + b"x"
    rows = spark.createDataFrame([(line,) for line in [*lines, *lines, near]], "data binary")
    found = line_dedup._buckets(rows.repartition(4)).distinct().collect()
    assert {r.line for r in found} == {line_dedup._number(line) for line in (lines[0], near)}
    expected = set.intersection(*(set(line_dedup.signature_bands([line]).ravel().tolist())
                                  for line in (lines[0], near)))
    assert {r.bucket for r in found} == expected and len(found) == 2 * len(expected)


def test_a_bucket_may_go_on_in_the_next_batch():
    batches = [line_dedup._together(np.array(buckets), np.array(lines)) for buckets, lines in (
        ([5, 6, 7], [1, 2, 3]), ([5, 8], [1, 4]), ([7, 5, 1 << 60], [9, 8, 1]), ([1 << 60], [2]))]
    found = {pair for batch in line_dedup.shared_buckets(batches)
             for pair in zip(batch["bucket"].to_pylist(), batch["line"].to_pylist())}
    assert found == {(5, 1), (5, 8), (7, 3), (7, 9), (1 << 60, 1), (1 << 60, 2)}


def test_crowded_buckets_are_compared_completely(spark, monkeypatch):
    """Lines that share a bucket are found similar whichever of them comes first."""
    # Made-up lines: forty unlike ones, each with a near copy, all in one bucket.
    rng = random.Random(4)
    lines = ["".join(rng.choices("abcdefgh", k=80)) for _ in range(40)]
    lines = [line.encode() for line in [*lines, *(f"{line}x" for line in lines)]]
    monkeypatch.setattr(line_dedup, "_buckets", lambda rows: spark.createDataFrame(
        [(1, line_dedup._number(line)) for line in lines * 2], "bucket long, line long"))
    rows = spark.createDataFrame([(line,) for line in lines], "data binary")
    found = {r.line: r.component for r in line_dedup.line_components(rows).collect()}
    numbers = [line_dedup._number(line) for line in lines]
    assert [found[n] for n in numbers] == [min(p) for p in zip(numbers[:40], numbers[40:])] * 2


def test_lines_of_a_crowded_bucket_are_sent_once_and_not_once_a_pair(spark, monkeypatch):
    # Made-up lines: all in one bucket, the last two of them similar.
    rng = random.Random(6)
    lines = ["".join(rng.choices("abcdefgh", k=80)).encode() for _ in range(299)]
    lines.append(lines[-1] + b"x")
    members = spark.createDataFrame([(1, i, i) for i in range(300)],
                                    "bucket long, line long, component long")
    contents = spark.createDataFrame(list(enumerate(lines)), "line long, content binary")
    for most, parts in ((1000, 1), (100, 3)):
        monkeypatch.setattr(line_dedup, "CELL_LINES", most)
        cells = line_dedup._cells(members, contents)
        assert cells.count() == 300 * parts
        found = line_dedup._links_within(cells.join(contents, "line")).distinct()
        assert [tuple(r) for r in found.collect()] == [(299, 298)]


def test_a_text_is_split_once_however_many_lines_it_has(spark):
    rows = [(1, "\n".join(f"number {i}" for i in range(50))), (2, "number 7\nlast")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").checkpoint()
    kept = line_dedup.drop_repeated_lines(docs)
    assert "last" in {r.text for r in kept.collect()}
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_pipeline_keeps_nothing_of_a_copied_document(spark):
    text = "\n\n".join(["Contents", _text(8, 60).replace("\n", " "), "by the river", "- light",
                       _text(9, 60).replace("\n", " "), "Back"])
    docs = spark.createDataFrame([(i, text) for i in (1, 2, 3)], "doc_id long, text string")
    kept = corpus_pipeline.drop_lines(spark, docs.checkpoint(), "").checkpoint()
    kept = corpus_pipeline.drop_near_duplicates(spark, kept, "")
    assert [tuple(r) for r in kept.collect()] == [(1, text)]


def test_toxic_sentences_are_learnt_from_document_labels(spark, nothing):
    rng = random.Random(7)

    def sentence(bad: bool) -> str:
        return " ".join([*rng.choices(WORDS[:5], k=6), *["rotten"] * bad]) + ". "

    rows = [(i, "".join(sentence(i % 4 == 0 and k == 2) for k in range(5))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)],
                                   "doc_id long, toxic int")
    model = toxicity.fit_on_labels(docs, labels)
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((got[i].score >= 0.5) == (i % 4 == 0) for i in range(200, 400))
    (found,) = got[200].offending
    assert "rotten" in rows[200][1].encode()[found.start:found.start + found.length].decode()
    assert got[1000].score == 0 and math.isfinite(model.bias)
    assert toxicity.score_toxicity(nothing, toxicity.fit([], [])).count() == 0


def test_sentences_are_scored_by_their_distinct_words(spark):
    from xxhash import xxh32_intdigest

    def odds(sentence: bytes) -> float:
        parts = []
        for word in set(re.findall(rb"[a-z\x80-\xff]+", sentence)):
            parts += [word] + ([b"<" + word[:6], word[-6:] + b">"] if len(word) > 6 else [])
        return model.bias + sum(model.weights[xxh32_intdigest(x) % toxicity.WEIGHTS] for x in parts)

    model = toxicity.SentenceModel(np.random.default_rng(3).normal(size=toxicity.WEIGHTS), -0.5)
    texts = [*TEXTS, (20, "..."), (20, " . a!b"), (None, "\n\nNo.  Stones? "), (21, "1 2 3. Überlänge\0x")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    got = toxicity.score_toxicity(docs, model).collect()
    for (i, text), row in zip(texts, got, strict=True):
        found = [(s.start(), len(s[0]), odds(s[0]))
                 for s in re.finditer(rb"[^.!?\n]+", (text or "").encode().lower())]
        none = math.prod(1 / (1 + math.exp(x)) for *_, x in found)
        assert row.doc_id == i and row.score == pytest.approx(1 - none)
        assert [(s.start, s.length) for s in row.offending] == [(a, n) for a, n, x in found if x > 0]
        assert [s.score for s in row.offending] == pytest.approx(
            [1 / (1 + math.exp(-x)) for *_, x in found if x > 0])


def test_results_do_not_depend_on_the_number_of_cores(spark, tmp_path, monkeypatch):
    """Executors come and go between the reads of one job, and with them Spark's default parallelism."""
    path = str(tmp_path / "docs")
    rows = [(i, f"{_text(i % 40, 30)}\npassage {i % 40} under the mit license") for i in range(400)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(7).write.parquet(path)
    docs, cores = spark.read.parquet(path), iter(range(2, 10_000))
    items = spark.createDataFrame([(1, _text(3, 30))], "item_id long, text string")

    def other_cores(df):
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", str(next(cores) % 3 * 7 + 1))
        return cut(df)

    cut = simhash.cut_lineage
    for module in (simhash, decontamination, line_dedup):
        monkeypatch.setattr(module, "cut_lineage", other_cores)
    try:
        assert simhash.one_of_each_group(docs).count() == 40
        assert {r.doc_id % 40 for r in decontamination.contaminated_passages(
            docs, items).collect()} == {3}
        assert line_dedup.drop_repeated_lines(docs).count() == 40
        assert licence_scan.scan_licences(docs).where("labels = 'mit'").count() == 400
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
