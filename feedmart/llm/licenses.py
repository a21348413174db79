"""License notices in texts, found by diagonal voting.

All rolling word pairs of a text meet the word pairs of license templates in an equi-join on their
hashes. A match between place i of the text and place j of a template votes for the diagonal i - j,
so an unbroken copy gets all its votes on one. Added or missing words move the rest of a copy to a
neighbouring diagonal: neighbours are merged. A merged span counts when its words hold enough of
the template.

Only DataFrame functions take part. Templates have a fixed size and are broadcast; votes of a text stay
with it, and texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.tables import documents

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words are what other ASCII characters than letters and digits leave; everything outside ASCII belongs to them.
_BETWEEN = "".join(c for c in map(chr, range(128)) if not c.isalnum())
#: Short names of licenses, which count only word for word.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))
#: Notices that licenses ask for, with the label that they stand for.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
               "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
            "the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("cc-by", "licensed under CC BY"),
    ("cc-by", "licensed under a Creative Commons Attribution"),
    ("reserved", "all rights reserved"))
#: Share of a template's word pairs that a span must hold.
LEAST_SHARE = 0.8
#: One in so many words of a template may be added or missing between merged diagonals; diagonals with
#: fewer votes than that are chance matches of common pairs.
SLACK = 10
_KEY = ["doc_id", "digest"]


def text_words(text: str) -> Column:
    """The words of a text, with A-Z in lower case; null has none."""
    spaced = F.translate(F.coalesce(text, F.lit("")), _CAPITALS + _BETWEEN, _CAPITALS.lower() + " " * len(_BETWEEN))
    return F.array_remove(F.split(spaced, " "), "")


def word_pairs(words: str) -> Column:
    """Each word (``one``) with the next (``two``, null after the last) and its place (``at``)."""
    last = F.greatest(F.size(words) - 1, F.lit(0))
    return F.arrays_zip(F.sequence(F.lit(0), last).alias("at"), F.col(words).alias("one"), F.slice(words, F.lit(2), last).alias("two"))


def pair_code(pair: Column) -> Column:
    return F.xxhash64(pair["one"], pair["two"])


def template_pairs(templates: DataFrame) -> DataFrame:
    """The word pairs of ``templates`` (``label``, ``text``, ``phrase``) by place, with each template's number of pairs.

    Templates need two words or more; others match nothing.
    """
    words = templates.distinct().select(F.xxhash64("label", "text", "phrase").alias("template"), "label", "phrase",
                                        text_words("text").alias("words"))
    pairs = words.select("template", "label", "phrase", (F.size("words") - 1).alias("pairs"), F.explode(word_pairs("words")).alias("pair"))
    return pairs.where("pair.two is not null").withColumn("code", pair_code(F.col("pair")))


def digest(text: str) -> Column:
    """With the doc_id, names a row, so that what was found can meet it again; equal rows find the same."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def license_spans(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """Where the texts of ``docs`` hold ``templates``.

    Returns ``doc_id``, ``digest``, ``label``, ``phrase``, ``share`` (of the template's pairs, LEAST_SHARE or more for phrases
    and notices alike), ``first`` and ``last`` (words of the span, from 0). Phrases have no slack. A pair of
    words is compared as text once its hash matches. Equal rows give one set of spans.
    """
    known = template_pairs(templates)
    # Pairs of no template leave before their array is taken apart, which would cost more than the rest.
    codes = [r["code"] for r in known.select("code").distinct().collect()]
    words = docs.select("doc_id", digest("text").alias("digest"), text_words("text").alias("words"))
    own = words.select(*_KEY, F.explode(F.filter(word_pairs("words"), lambda pair: pair_code(pair).isin(codes))).alias("own"))
    votes = (own.withColumn("code", pair_code(F.col("own"))).join(F.broadcast(known), "code")
             .where("own.one = pair.one and own.two = pair.two")
             .select(*_KEY, "template", "label", "phrase", "pairs", F.col("pair.at").alias("at"),
                     F.expr("own.at - pair.at").alias("diagonal"))
             .repartition(*_KEY))
    template = [*_KEY, "template", "label", "phrase", "pairs"]
    slack = F.floor(F.col("pairs") / SLACK)
    diagonals = votes.groupBy(*template, "diagonal").agg(F.collect_set("at").alias("places")).where(F.size("places") > slack)
    along = Window.partitionBy(*template).orderBy("diagonal")
    far = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > slack, F.lit(True))
    merged = (diagonals.withColumn("far", far.cast("int")).withColumn("span", F.sum("far").over(along))
              .groupBy(*template, "span").agg(
                  F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("held"),
                  F.min(F.col("diagonal") + F.array_min("places")).alias("first"),
                  F.max(F.col("diagonal") + F.array_max("places") + 1).alias("last")))
    short = F.col("last") - F.col("first") <= F.col("pairs") + 2 * slack
    return merged.where((F.col("held") >= LEAST_SHARE * F.col("pairs")) & short).select(
        *_KEY, "label", "phrase", (F.col("held") / F.col("pairs")).alias("share"), "first", "last")


def label_licenses(docs: DataFrame, phrases: tuple[tuple[str, str], ...] = PHRASES,
                   notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """The licenses that whole texts name.

    Returns a row per input row: ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and ``last_word``
    (their least and greatest start, else null), ``base_labels`` (of phrases), ``labels`` (of notices too), both
    distinct, sorted and joined by commas, and ``score`` (the largest share of a template, 0 without any).
    Null and empty texts have no words and no labels. Columns other than ``doc_id`` and ``text`` are left out.
    """
    rows = [(*x, True) for x in phrases] + [(*x, False) for x in notices]
    spans = license_spans(docs, docs.sparkSession.createDataFrame(rows, "label string, text string, phrase boolean"))
    start = F.when(F.col("phrase"), F.col("first"))
    names = [F.array_join(F.array_sort(F.collect_set(c)), ",") for c in (F.when(F.col("phrase"), F.col("label")), "label")]
    found = spans.groupBy(F.col("doc_id").alias("own_id"), F.col("digest").alias("own_digest")).agg(
        F.count(start).alias("n_base"), F.min(start).cast("bigint").alias("first_word"), F.max(start).cast("bigint").alias("last_word"),
        names[0].alias("base_labels"), names[1].alias("labels"), F.max("share").alias("score"))
    sized = docs.select("doc_id", digest("text").alias("digest"), F.size(text_words("text")).cast("bigint").alias("n_words"))
    same = sized["doc_id"].eqNullSafe(found["own_id"]) & (sized["digest"] == found["own_digest"])
    return sized.join(found, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that all documents name."""
    return label_licenses(documents(spark, folder))
