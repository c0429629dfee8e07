"""Licence notices in documents: a trained classifier names the family, a template confirms it."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Customary notices by family, as authors put them into files and pages.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License. See LICENSE in the project root for license information."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("Apache", "Licensed under the Apache License, Version 2.0."),
    ("Apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache", "Released under the Apache License 2.0."),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."),
    ("GPL", "Released under the GNU GPL version 2 or later."),
    ("LGPL", "This library is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL", "You can redistribute this library under the terms of the GNU Lesser General Public License."),
    ("AGPL", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("BSD", "Released under the BSD 3-Clause License."),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met."),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("CC0", "To the extent possible under law, the author has waived all copyright under CC0 1.0 Universal."),
    ("CC-BY", "Licensed under CC BY 4.0."),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-ND", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-ND", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
]
UNKNOWN = "unknown"


def once(value: Column, use) -> Column:
    """use(value), with the value computed once however often `use` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def word_ngrams(text: Column) -> Column:
    """All runs of two and three words, without case, punctuation and figures."""
    def runs(words: Column, size: int) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)))
        joined = F.transform(starts, lambda i: F.concat_ws(" ", *(F.get(words, i + j) for j in range(size))))
        return F.when(F.size(words) >= size, joined).otherwise(F.array().cast("array<string>"))

    return once(F.split(F.trim(F.regexp_replace(F.lower(text), "[^a-z]+", " ")), " "), lambda words: F.concat(runs(words, 2), runs(words, 3)))


def log_sum(values: str, temperature: float) -> Column:
    """The logarithm of the sum of exp(value / temperature) over an array."""
    most = F.array_max(values)
    return most / temperature + F.log(F.aggregate(values, F.lit(0.0), lambda s, v: s + F.exp((v - most) / temperature)))


def holds(notice: int) -> Column:
    """How many of the collected features stand in a notice."""
    return F.size(F.filter("held", lambda h: F.array_contains(h["notices"], notice)))


def paragraphs(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """doc_id, paragraph number and text of every line that holds any."""
    parts = docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(F.split(F.col(text), "\n")).alias("paragraph", "text"))
    return parts.where(F.length(F.trim("text")) > 0)


def ordinary_paragraphs(every: DataFrame, count: int) -> DataFrame:
    """`count` different paragraphs without words of licences, picked by hash."""
    plain = every.where(~F.lower("text").rlike("licen[cs]e|copyright|permission|redistribut"))
    return plain.select("text").distinct().orderBy(F.xxhash64("text"), "text").limit(count)


def passages(docs: DataFrame, doc_id: str, text: str, vocabulary: list[str]) -> DataFrame:
    """Blocks of lines without a blank one between them, and each of their lines, where the block holds any of the n-grams.

    `paragraph` is the number of the (first) line, `block` tells blocks apart and `whole` blocks of several lines from lines.
    """
    # Each line carries its number through the split into blocks; n-grams leave figures out.
    numbered = F.array_join(F.transform(F.split(F.col(text), "\n"), lambda line, i: F.concat(i.cast("string"), F.lit(":"), line)), "\n")
    blocks = docs.select(F.col(doc_id).alias("doc_id"), F.explode(F.split(numbered, r"(?:^|\n)[0-9]+:[^\S\n]*(?=\n|$)")).alias("lines"))
    blocks = blocks.where(F.exists(word_ngrams(F.col("lines")), lambda g: g.isin(vocabulary)))
    lines = F.split(F.ltrim(F.regexp_replace("lines", "^\n", "")), "\n")
    units = F.when(F.size(lines) > 1, F.concat(F.array(F.array_join(lines, " ")), lines)).otherwise(lines)
    found = blocks.select("doc_id", F.xxhash64("lines").alias("block"), F.size(lines).alias("size"), F.posexplode(units).alias("at", "text"))
    return found.select("doc_id", "block", F.regexp_extract("text", "^([0-9]+):", 1).cast("int").alias("paragraph"), ((F.col("size") > 1) & (F.col("at") == 0)).alias("whole"), "text")


def train(background: DataFrame, common: float = 0.01):
    """(features, intercepts, temperature) from the notices and a table `text` of ordinary paragraphs.

    Whole notices and pieces of 4 words and more stand for their families and ordinary
    paragraphs for the unknown class. N-grams that more than `common` of those
    hold are no features. One in four examples only sets the temperature that
    makes the probabilities fit. `features` has one row per n-gram: its weight
    for each family and the notices that hold it.
    """
    spark = background.sparkSession
    families = [UNKNOWN, *dict.fromkeys(f for f, _ in NOTICES)]
    notices = spark.createDataFrame([(i, families.index(f), t) for i, (f, t) in enumerate(NOTICES)], "notice int, label int, text string").coalesce(1)
    ordinary = background.select(F.lit(0).alias("label"), F.array_distinct(word_ngrams(F.col("text"))).alias("ngrams")).coalesce(2).cache()
    try:
        known = notices.select("notice", F.explode(F.array_distinct(word_ngrams(F.col("text")))).alias("ngram")).groupBy("ngram").agg(F.sort_array(F.collect_set("notice")).alias("notices"))
        seen = ordinary.select(F.explode("ngrams").alias("ngram")).groupBy("ngram").count().where(F.col("count") > common * max(1, ordinary.count()))
        table = sorted(known.join(seen, "ngram", "left_anti").collect())
        vocabulary = [r.ngram for r in table]
        words = F.split("text", " ")
        pieces = notices.withColumn("from", F.explode(F.sequence(F.lit(0), F.greatest(F.size(words) - 4, F.lit(0))))).withColumn("size", F.explode(F.array(*map(F.lit, (4, 6, 10, 16, 99)))))
        pieces = pieces.select("label", word_ngrams(F.array_join(F.slice(words, F.col("from") + 1, F.col("size")), " ")).alias("ngrams"))
        # A piece without any feature says nothing about its family.
        pieces = pieces.where(F.arrays_overlap("ngrams", F.array(*map(F.lit, vocabulary))))
        rows = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="ngrams", outputCol="features", binary=True).transform(ordinary.union(pieces).withColumn("part", F.pmod(F.xxhash64("ngrams"), F.lit(4)))).coalesce(2).cache()
        try:
            model = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=40, standardization=False).fit(rows.where("part > 0"))
            from pyspark.ml.functions import vector_to_array

            raw = model.transform(rows.where("part = 0")).select("label", vector_to_array("rawPrediction").alias("raw"))
            heat = [0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0]
            losses = raw.agg(*(F.avg(log_sum("raw", t) - F.get("raw", F.col("label")) / t) for t in heat)).first()
            temperature = min(zip([x if x is not None else 9e9 for x in losses], heat, strict=True))[1]
        finally:
            rows.unpersist()
    finally:
        ordinary.unpersist()
    weights = model.coefficientMatrix.toArray()
    features = spark.createDataFrame([(r.ngram, [float(x) for x in weights[:, i]], r.notices) for i, r in enumerate(table)], "ngram string, weights array<double>, notices array<int>")
    return features, [float(x) for x in model.interceptVector], temperature


def licence_notices(docs: DataFrame, background: int = 4000, sure: float = 0.5, alike: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, paragraph, family, probability, notice, similarity, confirmed) for each paragraph with a notice.

    A paragraph is a line, or a block of lines without a blank one between them,
    as notices are often wrapped; `paragraph` is the number of its first line. A
    block gives a row if it holds more of a notice than each of its lines, and
    then takes the place of their unconfirmed rows of that family. The classifier, trained on customary notices and on
    `background` ordinary paragraphs picked by hash, reads all of them; those
    whose likeliest class is unknown or less than `sure` give no row. `notice`
    is the customary notice of that family of which the paragraph holds most,
    `similarity` that part, and `confirmed` whether it reaches `alike`.

    Null and empty texts give no rows, repeated rows one result; other columns
    play no part.
    """
    families = [UNKNOWN, *dict.fromkeys(f for f, _ in NOTICES)]
    features, intercepts, temperature = train(ordinary_paragraphs(paragraphs(docs, doc_id, text), background))
    sizes = {r.notice: r["count"] for r in features.select(F.explode("notices").alias("notice")).groupBy("notice").count().collect()}
    # The feature table is as large as the notices above, whatever the documents.
    vocabulary = [r.ngram for r in features.select("ngram").collect()]
    units = passages(docs, doc_id, text, vocabulary)
    found = units.select("doc_id", "block", "paragraph", "whole", F.explode(F.array_distinct(word_ngrams(F.col("text")))).alias("ngram")).join(F.broadcast(features), "ngram")
    held = found.groupBy("doc_id", "block", "paragraph", "whole").agg(F.collect_set(F.struct("ngram", "weights", "notices")).alias("held"))
    start = F.array(*map(F.lit, intercepts))
    raw = F.aggregate("held", start, lambda s, h: F.zip_with(s, h["weights"], lambda a, b: a + b))
    scored = held.withColumn("raw", raw).withColumn("best", F.array_max("raw")).withColumn("class", F.array_position("raw", F.col("best")).cast("int") - 1)
    scored = scored.withColumn("probability", F.exp(F.col("best") / temperature - log_sum("raw", temperature)))
    scored = scored.where((F.col("class") > 0) & (F.col("probability") >= sure))
    parts = [
        F.struct((holds(i) / sizes.get(i, 1)).alias("similarity"), F.lit(families.index(f)).alias("class"), F.lit(t).alias("notice"))
        for i, (f, t) in enumerate(NOTICES)
    ]
    scored = scored.withColumn("template", F.array_max(F.filter(F.array(*parts), lambda p: p["class"] == F.col("class"))))
    similarity, same = F.col("template.similarity"), Window.partitionBy("doc_id", "block", "class")
    scored = scored.withColumn("of_lines", F.coalesce(F.max(F.when(~F.col("whole"), similarity)).over(same), F.lit(-1.0))).withColumn("of_block", F.max(F.when(F.col("whole"), similarity)).over(same))
    better = F.coalesce(F.col("of_block") > F.col("of_lines"), F.lit(False))
    scored = scored.where(F.when(F.col("whole"), better).otherwise(~better | (similarity >= alike)))
    return scored.select(
        "doc_id", "paragraph", F.element_at(F.array(*map(F.lit, families)), F.col("class") + 1).alias("family"), "probability", "template.notice", "template.similarity",
        (F.col("template.similarity") >= alike).alias("confirmed"),
    )
