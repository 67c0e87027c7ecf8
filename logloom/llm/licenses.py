"""Licence terms in texts, found by name and by the wording of known notices.

A notice is found where a short stretch of text contains most of its words. That is an exact set
similarity join between stretches and notices: words are put in one order, from rare to frequent in
the whole corpus, and a pair can only reach the threshold if the first words of both sets meet, the
stretch has enough words, and enough words follow the first one they share. Only pairs that pass are
compared in full. Everything runs as built-in column expressions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.tables import read_table

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Names of licences, and the label that each one gives.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: The wording of well-known notices, and the label that each one gives.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software"),
    ("apache", "You may not use this file except in compliance with the License. Unless required by applicable "
               "law or agreed to in writing, software distributed under the License is distributed on an AS IS "
               "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation, either version 3 of the "
            "License, or at your option any later version"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met: Redistributions of source code must retain the above "
            "copyright notice, this list of conditions and the following disclaimer"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
)
#: Least share of a notice's different words that a stretch of text must contain.
CONTAINMENT = 0.8


def plain_words(text: str) -> Column:
    """The words of ``text`` in lower case with one space before, between and after them."""
    lower = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, NOT_A_WORD, " ")), F.lit(" "))


def notice_words(notice: str) -> list[str]:
    return [word for word in re.split(NOT_A_WORD, notice.lower()) if word]


def rare_first(docs: DataFrame, vocabulary: list[str], words: str = "words") -> list[str]:
    """``vocabulary`` by the number of rows of ``docs`` with each word, then by the word itself."""
    known = F.array_intersect(F.split(words, " "), F.lit(vocabulary))
    counts = docs.select(F.explode(known).alias("word")).groupBy("word").agg(F.count("*").alias("n")).collect()
    frequency = {row.word: row.n for row in counts}
    return sorted(vocabulary, key=lambda word: (frequency.get(word, 0), word))


def containment(words: str, notice: str, order: list[str], threshold: float) -> Column:
    """Greatest share of the notice's words in one stretch of the text, or null below ``threshold``.

    ``words`` is an array. Stretches are twice as long as the notice and overlap by half, so that any
    passage of the notice's length lies in one.
    """
    length = len(notice_words(notice))
    wanted = [word for word in order if word in set(notice_words(notice))]
    need = math.ceil(threshold * len(wanted) - 1e-9)
    first_wanted = F.lit(wanted[:len(wanted) - need + 1])
    starts = F.sequence(F.lit(1), F.greatest(F.size(words), F.lit(1)), F.lit(length))
    stretches = F.transform(starts, lambda start: F.array_intersect(
        F.lit(order), F.slice(words, start, F.lit(2 * length))))

    def share(known: Column) -> Column:
        first_known = F.slice(known, F.lit(1), F.greatest(F.size(known) - need + 1, F.lit(0)))
        shared = F.get(F.array_intersect(first_wanted, first_known), F.lit(0))
        follow = F.least(len(wanted) - F.array_position(F.lit(wanted), shared),
                         F.size(known) - F.array_position(known, shared))
        overlap = F.size(F.array_intersect(F.lit(wanted), known))
        return F.when((F.size(known) >= need) & shared.isNotNull(), F.when(
            follow + 1 >= need, F.when(overlap >= need, overlap / F.lit(float(len(wanted))))))

    return F.when(F.arrays_overlap(words, first_wanted), F.array_max(F.transform(stretches, share)))


def find_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES,
                  threshold: float = CONTAINMENT) -> DataFrame:
    """Add what ``text`` says about licences to ``docs``; other columns stay as they are.

    ``n_words``; ``n_named``, the places where a licence is named, with ``first_word`` and
    ``last_word``, the least and greatest of them (null if there are none); ``named``, the labels of
    those names; ``labels``, these and the labels of notices of which a stretch of text contains at
    least ``threshold``; ``score``, 1 for a name, else the greatest such share, else 0. Labels are
    sorted arrays. A null text has no words. Columns of ``docs`` with these names are replaced.
    """
    added = ("n_words", "n_named", "first_word", "last_word", "named", "labels", "score")
    row = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name not in added)).alias("row")
    texts = docs.select(row, plain_words("text").alias("words"))
    order = rare_first(docs.select(plain_words("text").alias("words")),
                       sorted({word for _, notice in notices for word in notice_words(notice)}))

    def spaces(text: Column) -> Column:
        return F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))

    words = F.col("words")
    n_words = F.when(F.char_length(words) > 2, spaces(words) - 1).otherwise(0)
    first, last, number, named = [], [], F.lit(0), []
    for phrase, label in PHRASES.items():
        present = words.contains(f" {phrase} ")
        first.append(F.when(present, spaces(F.substring_index(words, f" {phrase} ", 1))))
        after = spaces(F.substring_index(words, f" {phrase} ", -1))
        last.append(F.when(present, n_words - after - len(phrase.split())))
        number += F.when(present, F.regexp_count(words, F.lit(f" {phrase}(?= )"))).otherwise(0)
        named.append(F.when(present, F.lit(label)))
    shares = F.array(*(F.struct(F.lit(label).alias("label"), containment("list", notice, order, threshold).alias("share"))
                       for label, notice in notices))
    found = texts.select("row", words, F.split(F.trim("words"), " ").alias("list")).select(
        "row", n_words.cast("long").alias("n_words"), number.cast("long").alias("n_named"),
        F.array_min(F.array(*first)).cast("long").alias("first_word"),
        F.array_max(F.array(*last)).cast("long").alias("last_word"),
        F.array_sort(F.array_compact(F.array(*named))).alias("named"),
        F.filter(shares, lambda notice: notice["share"].isNotNull()).alias("notices"))
    return found.select(
        "row.*", "n_words", "n_named", "first_word", "last_word", "named",
        F.array_sort(F.array_union("named", F.col("notices")["label"])).alias("labels"),
        F.when(F.col("n_named") > 0, 1.0).otherwise(
            F.coalesce(F.array_max(F.col("notices")["share"]), F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return find_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", F.col("n_named").alias("n_base"), "first_word", "last_word",
        F.array_join("named", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
