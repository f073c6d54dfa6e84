"""Find licence phrases and licence notices in texts, with SQL functions only.

Phrases are counted wherever their words stand next to each other. Notices are
found by an exact set-similarity join between blocks of all texts and a table
of templates: a block matches when it contains a given share of a template's
distinct words. Blocks are runs of words across line breaks, sized by the
template and overlapping by half, so a notice lies in one however it is wrapped,
and words scattered over a long text do not make one. Words are put in the order
of their frequency over all blocks, rarest first. A block can only match a template if it holds one of
the template's first few words (prefix filter), has enough template words at
all (length filter), and has enough of them left after the first one that both
share (positional filter); only such pairs are compared in full. A few words
name a licence: a notice needs those of its template and none that name another.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTAINMENT = 0.8

_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_LETTER = _GAP.replace("[", "[^", 1)

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Usual wording of licence notices, one or more per label.
TEMPLATES = {
    "All rights reserved.": "all-rights-reserved",
    "Licensed under the Apache License, Version 2.0": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU General Public License as published by the Free Software Foundation": "gpl",
    "This work is licensed under the GNU General Public License": "gpl",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files, to deal in the Software without restriction": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    "This work is dedicated to the public domain": "public-domain",
}

# Words that name a licence. A notice must hold those of its template, however many other words they share.
NAMES = frozenset("apache attribution cc domain gnu mit mozilla nc noncommercial".split())
# Words that turn a licence into another one. A notice must hold no others than its template.
CONDITIONS = frozenset("nc noncommercial noderivatives sharealike".split())


def _word_list(text):
    return F.split(text, _GAP + "+")


def _count(words):
    return F.size(F.array_remove(words, ""))


def scan_licenses(documents: DataFrame, phrases: Mapping[str, str] = PHRASES,
                  templates: Mapping[str, str] = TEMPLATES, containment: float = CONTAINMENT,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence labels of every document.

    Words are runs of digits, letters and non-ASCII characters. Returns the id,
    ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start, counted in words from 0;
    null without a place), ``base_labels`` (of phrases), ``labels`` (of phrases
    and notices; both distinct, sorted and joined by commas) and ``score``: 1
    with a phrase, else the largest share of a matching template.

    A null text is empty, and A-Z are lower-cased. Rows that repeat an id are reported each, with the
    notices of all of them.
    """
    spark = documents.sparkSession
    text, low = F.col("text"), F.col("low")
    # A match is the empty string before a phrase, so places may overlap.
    place_of = lambda some: f"(?i)(?<!{_LETTER})(?=(?:{some})(?!{_LETTER}))"
    spelled = {p: f"{_GAP}+".join(p.split()) for p in phrases}
    any_phrase = place_of("|".join(spelled.values()) or "(?!)")

    # Plain substring tests spare most texts the much slower pattern.
    possible = F.lit(False)
    for phrase in phrases:
        words = F.lit(True)
        for word in phrase.split():
            words &= F.contains(low, F.lit(word))
        possible |= words

    # Templates of up to ``span`` words are sought in blocks of twice as many, one starting every ``span`` words.
    spans: dict[int, list[str]] = {}
    for wording in templates:
        if _plain_words(wording):
            spans.setdefault(1 << (len(_plain_words(wording)) - 1).bit_length(), []).append(wording)

    def blocks(span: int, wordings: list[str]):
        known = F.array(*[F.lit(w) for w in sorted(CONDITIONS.union(*map(_plain_words, wordings)))])
        shortest = min(_least(t, containment) for t in wordings)
        starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.size("words") / span).cast("int") - 2))
        every = F.transform(starts, lambda i: F.struct(
            F.lit(span).alias("span"), F.array_intersect(known, F.slice("words", i * span + 1, 2 * span)).alias("known")))
        return F.filter(every, lambda block: F.size(block.known) >= shortest)

    vocabulary = sorted(CONDITIONS.union(*map(_plain_words, templates)))
    source = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    read = (source.withColumn("low", F.lower("text"))
            .select("id", F.when(possible, text).alias("text"), F.array_remove(_word_list(low), "").alias("words")))
    none = F.array().cast("array<string>")
    no_blocks = F.array().cast("array<struct<span: int, known: array<string>>>")
    places = [F.regexp_count(text, F.lit(place_of(s))) for s in spelled.values()]
    measured = read.select(
        "id", "text", F.size("words").cast("long").alias("n_words"),
        F.concat(no_blocks, *[blocks(*s) for s in spans.items()]).alias("blocks"),
        F.when(text.isNotNull(), F.array(*places)).otherwise(F.array().cast("array<int>")).alias("places"))
    total = F.aggregate("places", F.lit(0).cast("long"), lambda n, more: n + more)
    found = F.col("n_base") > 0
    before_first = F.regexp_extract(text, "(?s)^(.*?)" + any_phrase, 1)
    before_last = F.regexp_extract(text, "(?s)^(.*)" + any_phrase, 1)
    labels = F.array(*[F.lit(phrases[p]) for p in spelled]) if spelled else none
    base = F.transform(F.filter(F.arrays_zip(labels.alias("label"), F.col("places").alias("n")), lambda x: x.n > 0),
                       lambda x: x.label)
    measured = measured.withColumn("n_base", total).select(
        "id", "n_words", "n_base", "blocks", F.when(found, _count(_word_list(before_first)).cast("long")).alias("first_word"),
        F.when(found, _count(_word_list(before_last)).cast("long")).alias("last_word"),
        F.when(found, base).otherwise(none).alias("base")).checkpoint()

    # Template words by their frequency over all blocks: one row per word of the templates.
    held = measured.select("id", F.explode("blocks").alias("b")).select("id", "b.span", F.col("b.known").alias("words"))
    frequency = {r.word: r["count"] for r in held.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    rows = []
    for span, wordings in spans.items():
        for wording in wordings:
            words = [w for w in order if w in _plain_words(wording)]
            least = _least(wording, containment)
            named, other = sorted(NAMES.intersection(words)), sorted(CONDITIONS.difference(words))
            rows += [(span, word, place, words, least, named, other, templates[wording])
                     for place, word in enumerate(words[:len(words) - least + 1])]
    prefixes = spark.createDataFrame(rows, "span int, word string, place int, template array<string>, "
                                       "least int, named array<string>, other array<string>, label string")

    # The prefixes are no more than the words of the templates, so they may be broadcast.
    # Intersecting with the ordered vocabulary sorts a block's words by frequency.
    ordered = F.array(*[F.lit(w) for w in order]) if order else none
    sorted_blocks = held.select("id", "span", F.array_intersect(ordered, "words").alias("words"))
    pairs = (sorted_blocks.select("id", "span", "words", F.posexplode("words").alias("at", "word"))
             .join(F.broadcast(prefixes), ["span", "word"])
             .where((F.size("words") >= F.col("least"))
                    & (F.least(F.size("template") - F.col("place"), F.size("words") - F.col("at")) >= F.col("least"))))
    pairs = pairs.where((F.size(F.array_except("named", "words")) == 0) & ~F.arrays_overlap("other", "words"))
    shared = F.size(F.array_intersect("template", "words"))
    notices = (pairs.where(shared >= F.col("least")).groupBy("id")
               .agg(F.collect_set("label").alias("more"), F.max(shared / F.size("template")).alias("share"))
               .withColumnRenamed("id", "noticed"))

    joined = measured.join(notices, F.col("id").eqNullSafe(F.col("noticed")), "left")
    text_of = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    every = F.concat("base", F.coalesce("more", F.array().cast("array<string>")))
    return joined.select(
        F.col("id").alias(id_column), "n_words", "n_base", "first_word", "last_word",
        text_of(F.col("base")).alias("base_labels"), text_of(every).alias("labels"),
        F.when(found, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def _least(wording: str, containment: float) -> int:
    """How many distinct words of a template a block must hold."""
    return ceil(containment * len(set(_plain_words(wording))) - 1e-9)


def _plain_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() or ord(c) > 127 else " " for c in text).lower().split()
