"""License notices in documents, found by voting on alignment diagonals.

Every run of ``GRAM`` words of a document is hashed and joined with the same runs of known notices. A
match at document word ``p`` and notice word ``q`` votes for the diagonal ``p - q``: the words of one copied
notice all vote for the same diagonal, and inserted or dropped words only move it a little. Votes are
counted per diagonal, neighbouring diagonals are merged, and a merged span counts as a notice when the
matched runs cover enough of the notice's words. Some words make another license of a notice, such as
"NonCommercial"; a span counts only for notices that have the same ones. The words that name a license, and its version
where the label has one, must stand in the span too. Fixed phrases are searched beside that.

The notices are a list, by default a constant of this module, so joining with them broadcasts a table of known size.

Defined results: null and empty texts have no words and no labels; a repeated row gets the same result
each time; an empty table gives an empty result.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import lower_ascii, read_corpus, rolling

WORD_BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM = 3
DIAGONAL_GAP = 3
MIN_COVERED = 0.75

# Phrases whose presence alone gives a label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Words that change which license a notice grants, or whether it does, and what they stand for.
TERMS = {"noncommercial": "nc", "non": "nc", "nc": "nc", "sharealike": "sa", "alike": "sa", "sa": "sa",
         "noderivatives": "nd", "noderivs": "nd", "derivatives": "nd", "derivs": "nd", "nd": "nd",
         "lesser": "lesser", "affero": "affero", "not": "not", "never": "not", "longer": "not"}

# Words that name a license or its version. A span must hold those of its notice, since all else may be the same in another one.
NAMES = ("apache", "2", "mit", "gnu", "general", "public", "creative", "commons", "cc", "license")

# Label and wording of common notices: short statements, and the opening of longer license texts.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("lgpl", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("agpl", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("lgpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "Affero General Public License as published by the Free Software Foundation"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0"),
    ("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0"),
    *((label, f"This work is licensed under a Creative Commons {name} 4.0 International License") for label, name in [
        ("cc-by", "Attribution"), ("cc-by-nc", "Attribution-NonCommercial"), ("cc-by-sa", "Attribution-ShareAlike"),
        ("cc-by-nd", "Attribution-NoDerivatives"), ("cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
        ("cc-by-nc-nd", "Attribution-NonCommercial-NoDerivatives")]),
]


def license_words(text: Column) -> Column:
    """Lower-case words of letters and digits; every non-ASCII character belongs to a word."""
    return F.array_remove(F.split(lower_ascii(text), WORD_BREAK), "")


def _grams(words: Column) -> Column:
    return F.transform(rolling(words, GRAM), lambda g: F.xxhash64(g))


def term_places(words: Column) -> Column:
    """The words of ``TERMS`` and ``NAMES`` in a text, each with its place."""
    found = F.transform(words, lambda w, i: F.when(w.isin(*TERMS, *NAMES), F.struct(i.alias("place"), w.alias("word"))))
    return F.array_compact(found)


def _verified(span: Column, places: Column) -> Column:
    """Whether a span has all names of its notice, and its terms, no more and no fewer."""
    inside = F.transform(F.filter(places, lambda p: p["place"].between(span["first_word"], span["last_word"])), lambda p: p["word"])
    kinds = F.create_map(*[F.lit(x) for pair in TERMS.items() for x in pair])
    terms = F.array_sort(F.array_distinct(F.array_compact(F.transform(inside, lambda w: F.try_element_at(kinds, w)))))
    return (terms == span["terms"]) & (F.size(F.array_except(span["names"], inside)) == 0)


def notice_positions(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """One row per word run of the known notices: its hash, notice, place, and the notice's length, terms and names."""
    split = [(label, re.sub(r"[^0-9a-z]+", " ", text.lower()).split()) for label, text in notices]
    rows = [(i, label, words, sorted({TERMS[w] for w in words if w in TERMS}), sorted({*NAMES}.intersection(words)))
            for i, (label, words) in enumerate(split)]
    table = spark.createDataFrame(rows, "notice int, label string, words array<string>, terms array<string>, names array<string>")
    return table.select("notice", "label", "terms", "names", F.size("words").alias("notice_words"),
                        F.posexplode(_grams(F.col("words"))).alias("notice_pos", "gram"))


def notice_spans(docs: DataFrame, keys: list[str], notices: list[tuple[str, str]], words: str = "words") -> DataFrame:
    """Spans that may be known notices: ``keys``, label, terms, names, first and last word, and the covered share of the notice."""
    grams = docs.select(*keys, F.posexplode(_grams(F.col(words))).alias("pos", "gram"))
    votes = grams.join(F.broadcast(notice_positions(docs.sparkSession, notices)), "gram")
    diagonals = votes.groupBy(*keys, "notice", "label", "terms", "names", "notice_words", (F.col("pos") - F.col("notice_pos")).alias("diagonal")).agg(
        F.collect_set("notice_pos").alias("places"), F.min("pos").alias("first"), F.max("pos").alias("last"))
    along = Window.partitionBy(*keys, "notice").orderBy("diagonal")
    merged = diagonals.withColumn("new", (F.col("diagonal") - F.lag("diagonal").over(along) > DIAGONAL_GAP).cast("int"))
    merged = merged.withColumn("span", F.sum(F.coalesce("new", F.lit(0))).over(along))
    spans = merged.groupBy(*keys, "notice", "label", "terms", "names", "notice_words", "span").agg(
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
        F.min("first").alias("first_word"), (F.max("last") + GRAM - 1).alias("last_word"))
    covered = F.size(F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + GRAM - 1)))))
    return (spans.withColumn("covered", covered / F.col("notice_words"))
            .where((F.col("covered") >= MIN_COVERED) & (F.col("last_word") - F.col("first_word") < 2 * F.col("notice_words")))
            .select(*keys, "label", "terms", "names", "first_word", "last_word", "covered"))


def _phrase_places(spaced: Column, phrase: str) -> tuple[Column, Column, Column]:
    """Number of places of ``phrase``, and its first and last start, in words that each stand between two spaces."""
    wanted = "".join(f" {w} " for w in phrase.split())
    found = spaced.contains(wanted)

    def words_in(part: Column) -> Column:
        return ((F.length(part) - F.length(F.replace(part, F.lit(" "), F.lit("")))) / 2).cast("long")

    count = ((F.length(spaced) - F.length(F.replace(spaced, F.lit(wanted), F.lit("")))) / len(wanted)).cast("long")
    first = words_in(F.substring_index(spaced, wanted, 1))
    last = words_in(spaced) - words_in(F.substring_index(spaced, wanted, -1)) - len(phrase.split())
    return F.when(found, count).otherwise(F.lit(0).cast("long")), F.when(found, first), F.when(found, last)


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Per document: its words, the fixed phrases in it, and the labels of phrases and ``notices`` (label and wording)."""
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.coalesce(F.col(text), F.lit(""))).alias("text_hash"),
                        license_words(F.col(text)).alias("words"))
    spans = notice_spans(keyed, ["doc_id", "text_hash"], notices)
    labels = spans.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(
        F.collect_set(F.struct("label", "terms", "names", "first_word", "last_word", "covered")).alias("spans"))
    spaced = keyed.select("doc_id", "text_hash", term_places(F.col("words")).alias("terms"), F.size("words").cast("long").alias("n_words"),
                          F.concat(F.lit(" "), F.array_join("words", "  "), F.lit(" ")).alias("spaced"))
    places = [_phrase_places(F.col("spaced"), phrase) for phrase in PHRASES]
    base = spaced.select(
        "doc_id", "text_hash", "terms", "n_words", sum((p[0] for p in places), F.lit(0).cast("long")).alias("n_base"),
        F.least(*[p[1] for p in places]).alias("first_word"), F.greatest(*[p[2] for p in places]).alias("last_word"),
        F.array_compact(F.array(*[F.when(p[0] > 0, F.lit(label)) for p, label in zip(places, PHRASES.values())])).alias("base"))
    joined = base.join(labels, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left")
    joined = joined.withColumn("spans", F.filter("spans", lambda s: _verified(s, F.col("terms"))))
    own = F.coalesce(F.array_distinct("spans.label"), F.array().cast("array<string>"))
    return joined.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", own)), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.covered"), F.lit(0.0))).alias("score"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return scan_licenses(read_corpus(spark, folder))
