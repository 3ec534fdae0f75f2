"""Find licence notices through the positions of rare words.

The index holds the places of the rarest words of each notice template. Rarity is
measured over the scanned files themselves. A word of the index that a file holds says
where in it a notice would start. The notice is there if most of its other indexed words
stand in their places too, and its key phrase stands where it should. Notices that are
one fixed phrase are found and counted directly.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fixed phrases and their labels. No phrase may end with the words that it starts with.
PHRASES = [
    ("under the mit license", "mit"),
    ("apache license version 2", "apache-2"),
    ("cc by nc", "cc-by-nc"),
]

#: Notice templates: (label, words, key phrase that a notice must hold).
TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files",
     "permission is hereby granted free of charge"),
    ("mit", "released under the mit license", "mit license"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain "
                 "a copy of the license at http www apache org licenses license 2 0",
     "except in compliance with the license"),
    ("apache-2", "licensed to the apache software foundation asf under one or more contributor "
                 "license agreements", "apache software foundation"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the "
            "terms of the gnu general public license as published by the free software foundation",
     "gnu general public license"),
    ("gpl", "licensed under the gnu general public license version 3",
     "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license",
     "gnu lesser general public license"),
    ("lgpl", "under the terms of the gnu library general public license",
     "gnu library general public license"),
    ("agpl", "under the terms of the gnu affero general public license",
     "gnu affero general public license"),
    ("gfdl", "permission is granted to copy distribute and or modify this document under the terms "
             "of the gnu free documentation license", "gnu free documentation license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met",
     "redistribution and use in source and binary forms"),
    ("bsd", "use of this source code is governed by a bsd style license that can be found in the "
            "license file", "bsd style license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0",
     "mozilla public license"),
    ("epl", "this program and the accompanying materials are made available under the terms of the "
            "eclipse public license", "eclipse public license"),
    ("cddl", "the contents of this file are subject to the terms of the common development and "
             "distribution license", "common development and distribution license"),
    ("eupl", "licensed under the european union public licence",
     "european union public licence"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or "
            "without fee is hereby granted",
     "permission to use copy modify and or distribute this software"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event "
             "will the authors be held liable for any damages arising from the use of this software",
     "in no event will the authors be held liable"),
    ("boost", "distributed under the boost software license version 1 0",
     "boost software license"),
    ("artistic-2", "you can redistribute it and or modify it under the terms of the artistic license "
                   "2 0", "artistic license 2 0"),
    ("ofl", "this font software is licensed under the sil open font license version 1 1",
     "sil open font license"),
    ("ms-pl", "this source code is subject to the terms of the microsoft public license",
     "microsoft public license"),
    ("wtfpl", "do what the fuck you want to public license", "you want to public license"),
    ("odbl", "made available under the open database license", "open database license"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or "
            "neighboring rights to this work", "waived all copyright and related or neighboring"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international "
                 "license", "creative commons attribution noncommercial 4 0"),
    ("cc-by-nc-sa", "licensed under a creative commons attribution noncommercial sharealike 4 0 "
                    "international license",
     "creative commons attribution noncommercial sharealike"),
    ("cc-by-nc-nd", "licensed under a creative commons attribution noncommercial noderivatives 4 0 "
                    "international license",
     "creative commons attribution noncommercial noderivatives"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license",
     "creative commons attribution sharealike"),
    ("cc-by-nd", "licensed under a creative commons attribution noderivatives 4 0 international "
                 "license", "creative commons attribution noderivatives"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license",
     "creative commons attribution 4 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "unencumbered software released into the public domain"),
]

#: Places that the index holds of each template, and the share of them that a notice must keep.
INDEXED, SHARE = 8, 0.6
#: Words that a key phrase may stand away from its place, as notices get small changes.
SLACK = 3

_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _padded(text: Column) -> Column:
    """The words of a text in lower case, with one space around each; empty without words."""
    words = F.btrim(F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), _GAPS,
                                     " "))
    return F.concat(F.lit(" "), words, F.lit(" "))


def _count(text: Column, part: str) -> Column:
    """How often ``part`` occurs in a text without overlaps."""
    rest = F.length(F.replace(text, F.lit(part), F.lit("")))
    return ((F.length(text) - rest) / len(part)).cast("long")


def _phrase_places(padded: Column, n_words: Column, phrase: str) -> Column:
    """(n, first, last) of a phrase's places; NULL without one."""
    # With two spaces between words, phrases that follow each other share none.
    wide = F.replace(padded, F.lit(" "), F.lit("  "))
    wanted = "  ".join(["", *phrase.split(), ""])[1:-1]
    before, after = (F.substring_index(wide, wanted, i) for i in (1, -1))
    return F.when(F.contains(padded, F.lit(f" {phrase} ")), F.struct(
        _count(wide, wanted).alias("n"),
        F.floor((_count(before, " ") - 1) / 2).alias("first"),
        (n_words - F.floor((_count(after, " ") - 1) / 2) - len(phrase.split())).alias("last")))


def word_rarity(files: DataFrame) -> dict[str, float]:
    """Inverse document frequency of every template word over ``files`` (column ``words``).

    Only the fixed vocabulary of the templates comes to the driver.
    """
    vocabulary = sorted({word for _, text, _ in TEMPLATES for word in text.split()})
    present = F.array_intersect("words", F.array(*map(F.lit, vocabulary)))
    counts = (files.select(F.explode(F.array_append(present, F.lit(""))).alias("word"))
              .groupBy("word").agg(F.count("*").alias("n")).collect())
    found = {r["word"]: r["n"] for r in counts}
    total = found.pop("", 0)
    return {word: math.log((total + 1) / (found.get(word, 0) + 1)) for word in vocabulary}


def _postings(text: str, rarity: dict[str, float]) -> tuple[list[tuple[str, int]], int]:
    """The indexed (word, place) of a template, rarest first, and how many of them to look up.

    A notice keeps ``SHARE`` of them, so it can't lack all of those that are looked up.
    """
    places = sorted(((word, i) for i, word in enumerate(text.split())),
                    key=lambda x: (-rarity[x[0]], x))[:INDEXED]
    return places, len(places) - math.ceil(SHARE * len(places)) + 1


def with_notices(files: DataFrame, rarity: dict[str, float]) -> DataFrame:
    """``files`` with ``notices``, the (label, share) of every notice in ``words``.

    ``share`` is the part of a template's indexed words that stand in their places. All
    is worked out within a row, so a file needs no shuffle however many notices it has.
    """
    templates, starts = [], {}
    for number, (label, text, key) in enumerate(TEMPLATES):
        places, looked_up = _postings(text, rarity)
        for word, place in places[:looked_up]:
            starts.setdefault(word, []).append(F.struct(
                F.lit(number).alias("number"), F.lit(place).alias("place")))
        templates.append(F.struct(
            F.lit(label).alias("label"), F.lit(f" {key} ").alias("key"),
            F.lit(len(f" {text} ".split(f" {key} ")[0].split())).alias("at"),
            F.lit(len(key.split())).alias("length"),
            F.array(*(F.struct(F.lit(w).alias("word"), F.lit(i).alias("place"))
                      for w, i in places)).alias("places")))
    index = F.create_map(*(x for word, found in starts.items() for x in (F.lit(word), F.array(*found))))
    templates = F.array(*templates)

    def judge(hit: Column) -> Column:
        template = F.get(templates, hit["number"])
        kept = F.filter(template["places"], lambda p: F.coalesce(
            F.get("words", hit["start"] + p["place"]) == p["word"], F.lit(False)))
        first = F.greatest(hit["start"] + template["at"] - SLACK, F.lit(0))
        passage = F.array_join(F.slice("words", first + 1, template["length"] + 2 * SLACK), " ")
        return F.struct(template["label"].alias("label"),
                        (F.size(kept) / F.size(template["places"])).alias("share"),
                        F.contains(F.concat(F.lit(" "), passage, F.lit(" ")), template["key"])
                        .alias("has_key"))

    hits = F.array_distinct(F.flatten(F.array_compact(F.transform("words", lambda w, i: F.when(
        F.array_contains("rare", w), F.transform(index[w], lambda x: F.struct(
            x["number"].alias("number"), (i - x["place"]).alias("start"))))))))
    notices = F.filter(F.transform("hits", judge), lambda x: (x["share"] >= SHARE) & x["has_key"])
    rare = F.array_intersect("words", F.array(*map(F.lit, starts)))
    return (files.select("*", rare.alias("rare"))
            .select("*", F.when(F.size("rare") > 0, hits).alias("hits"))
            .select(*files.columns, F.coalesce(notices, F.array()).alias("notices")))


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with what licence notices its text holds.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the number of places of
    the fixed phrases and their smallest and largest start in words from 0;
    ``base_labels`` and, with those of the templates, ``labels``, distinct, sorted and
    comma-joined; ``score``, 1 with a fixed phrase, else the best template's share.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A text without
    notices, or NULL, has empty labels, score 0 and NULL places. Rows that repeat a
    ``doc_id`` are judged each by itself. An empty table gives an empty result.
    """
    files = docs.select("doc_id", _padded(F.col("text")).alias("padded")).select(
        "doc_id", "padded", F.split(F.btrim("padded"), " ").alias("words"))
    n_words = F.when(F.col("padded") == "  ", 0).otherwise(F.size("words")).cast("long")
    places = (_phrase_places(F.col("padded"), F.col("n_words"), phrase).alias(f"p{i}")
              for i, (phrase, _) in enumerate(PHRASES))
    scanned = (with_notices(files, word_rarity(files))
               .select("doc_id", "padded", "notices", n_words.alias("n_words"))
               .select("doc_id", "notices", "n_words", *places))
    each = range(len(PHRASES))
    base = F.array_sort(F.array_distinct(F.array_compact(F.array(*(
        F.when(F.col(f"p{i}").isNotNull(), label) for i, (_, label) in enumerate(PHRASES))))))
    return scanned.select(
        "doc_id", "n_words", "notices",
        sum((F.coalesce(f"p{i}.n", F.lit(0).cast("long")) for i in each),
            F.lit(0).cast("long")).alias("n_base"),
        F.least(*(F.col(f"p{i}.first") for i in each)).alias("first_word"),
        F.greatest(*(F.col(f"p{i}.last") for i in each)).alias("last_word"), base.alias("base")
    ).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", "notices.label")), ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(
            F.coalesce(F.array_max("notices.share"), F.lit(0.0))).alias("score"))
