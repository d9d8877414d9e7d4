"""License notices in texts: short phrases that name a license, and known notices that a block of
text holds nearly whole, whatever the order of their words, line breaks or small changes.

Notices are found by an exact set-similarity join. Words are ordered by how many texts hold them,
rarest first. A block that holds the required share of a notice's words must hold one of its
rarest few (its prefix), so blocks are joined to notices on those alone. Pairs that can't reach the
required number, by the block's size or by the places at which both hold the word, are dropped
before the rest is compared in full. Words outside all notices can't add to any overlap, so they are
left out of the sets; the set of all notices' words is small and known.

Blocks are runs of words twice as long as the longest notice, each starting in the middle of the
one before, so every notice lies whole in one of them. Null texts count as empty. Texts without words have
no labels and a score of 0. Equal rows get equal results.
"""

from __future__ import annotations

import math
import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a license where their words stand in a row.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Notices that public licenses ask to be kept with a work, or that name them in full.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("apache-2", "licensed under the Apache License, Version 2.0"),
]


def words(text: Column) -> Column:
    """The words of a text, with A to Z in lower case; every character beyond ASCII is part of one."""
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def _strings(values: list[str]) -> Column:
    return F.lit(list(values)).cast("array<string>")


def _word_order(texts: DataFrame, vocabulary: list[str]) -> list[str]:
    """The vocabulary by the number of texts that hold each word, rarest first."""
    counts = (texts.select(F.explode(F.array_intersect("_words", _strings(vocabulary))).alias("word"))
              .groupBy("word").count().collect())
    found = {r["word"]: r["count"] for r in counts}
    return sorted(vocabulary, key=lambda w: (found.get(w, 0), w))


def _phrase_starts(phrase: str) -> Column:
    """The places at which the phrase's words stand in a row; only texts that hold it are searched word by word."""
    parts = phrase.split()
    stands = lambda i: F.slice("_words", i + 1, len(parts)) == _strings(parts)
    places = F.filter(F.sequence(F.lit(0), F.size("_words") - len(parts)), stands)
    return F.when(F.col("_line").contains(f" {phrase} "), places).otherwise(F.array().cast("array<int>"))


def _prefixes(notices: list[tuple[str, list[str]]], order: list[str], share: float) -> Column:
    """A struct per notice and word of its prefix: the notice's words by rarity, how many of them a
    block must hold, and the word's place among them."""
    rank, rows = {w: i for i, w in enumerate(order)}, []
    for label, held in notices:
        held = sorted(set(held), key=rank.get)
        required = math.ceil(share * len(held))
        rows += [F.struct(F.lit(word).alias("word"), F.lit(label).alias("label"), _strings(held).alias("notice"),
                          F.lit(required).alias("required"), F.lit(place).alias("notice_place"))
                 for place, word in enumerate(held[:len(held) - required + 1])]
    return F.array(*rows)


def find_notices(texts: DataFrame, notices: list[tuple[str, str]] = NOTICES, share: float = 0.9) -> DataFrame:
    """For each ``_key`` of ``texts`` and label: ``held``, the largest share of a notice's words that
    a block of the text's ``_words`` holds, where that is ``share`` or more."""
    notices = [(label, re.sub(SEPARATORS, " ", text.lower()).split()) for label, text in notices]
    step = max(len(held) for _, held in notices)
    order = _word_order(texts, sorted({w for _, held in notices for w in held}))
    prefixes = texts.sparkSession.range(1).select(F.inline(_prefixes(notices, order, share)))
    rare = sorted({w for _, held in notices for w in sorted(set(held), key=order.index)[:len(set(held)) - math.ceil(share * len(set(held))) + 1]})
    starts = F.sequence(F.lit(1), F.size("_words"), F.lit(step))
    blocks = (texts.where(F.arrays_overlap("_words", _strings(rare)))
              .select("_key", F.explode(F.transform(starts, lambda i: F.array_intersect(_strings(order), F.slice("_words", i, 2 * step)))).alias("block"))
              .select("_key", "block", F.posexplode("block").alias("block_place", "word")))
    size, left = F.size("block"), F.least(F.size("block") - F.col("block_place"), F.size("notice") - F.col("notice_place"))
    reachable = (size >= F.col("required")) & (F.least("block_place", "notice_place") + left >= F.col("required"))
    pairs = blocks.join(F.broadcast(prefixes), "word").where(reachable)
    shared = F.size(F.array_intersect("notice", "block"))
    return (pairs.where(shared >= F.col("required")).groupBy("_key", "label").agg(F.max(shared / F.size("notice")).alias("held")))


def scan(docs: DataFrame, keys: list[str], text: str = "text", notices: list[tuple[str, str]] = NOTICES, share: float = 0.9) -> DataFrame:
    """``keys`` of every row, with n_words, n_base (places of phrases that name a license), first_word
    and last_word (the first and last such place, in words from 0), base_labels (the licenses they name), labels (these
    and those of notices found) and score: 1 with a phrase, else the largest share of a notice held."""
    column = F.col(f"`{text}`")
    rows = docs.select(*(F.col(f"`{k}`") for k in keys), F.struct(F.xxhash64(column), F.xxhash64(F.lit(1), column)).alias("_key"),
                       words(column).alias("_words"))
    lined = rows.withColumn("_line", F.concat(F.lit(" "), F.array_join("_words", " "), F.lit(" ")))
    starts = lined.select(*(f"`{k}`" for k in keys), "_key", F.size("_words").cast("long").alias("n_words"),
                          *(_phrase_starts(p).alias(f"_at{i}") for i, p in enumerate(PHRASES)))
    places = F.flatten(F.array(*(f"_at{i}" for i in range(len(PHRASES)))))
    named = F.array_compact(F.array(*(F.when(F.size(f"_at{i}") > 0, label) for i, label in enumerate(PHRASES.values()))))
    found = find_notices(rows, notices, share).groupBy("_key").agg(F.collect_list("label").alias("_found"), F.max("held").alias("_held"))
    joined = starts.withColumns({"_places": places, "_named": named}).join(found, "_key", "left")
    both = F.array_union("_named", F.coalesce("_found", F.array().cast("array<string>")))
    return joined.select(
        *(f"`{k}`" for k in keys), "n_words", F.size("_places").cast("long").alias("n_base"),
        F.array_min("_places").cast("long").alias("first_word"), F.array_max("_places").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("_named")), ",").alias("base_labels"), F.array_join(F.array_sort(both), ",").alias("labels"),
        F.when(F.size("_named") > 0, 1.0).otherwise(F.coalesce("_held", F.lit(0.0))).alias("score"))
