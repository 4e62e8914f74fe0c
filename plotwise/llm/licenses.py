"""Licence notices in texts, by a trained paragraph classifier.

A sparse logistic regression over words and word pairs gives each paragraph's
licence family, or none; long paragraphs are read in overlapping pieces, so that
the words around a notice don't outvote it. It learns from notices with words left out, made from
the templates below, and from paragraphs of the corpus itself. The probability
that a family must reach is set on paragraphs that the training didn't see, so
that ordinary text stays unknown. A prediction counts once the paragraph also
has enough of one of the family's templates, its licence's name and version among it;
other versions stay unknown. Only DataFrame functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plotwise.llm.tasks import sample_by_hash

# Usual wordings of short notices, by SPDX id; BSD licences share most of their text.
NOTICES = {
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3", "SPDX-License-Identifier: AGPL-3.0-only"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "you may not use this file except in compliance with the License", "SPDX-License-Identifier: Apache-2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted", "licensed under the 2-Clause BSD License", "licensed under the 3-Clause BSD License", "SPDX-License-Identifier: BSD-2-Clause", "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY-4.0": ["licensed under a Creative Commons Attribution 4.0 International License", "Licensed under CC BY 4.0", "available under CC BY 4.0"],
    "CC-BY-NC-4.0": ["licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Licensed under CC BY-NC 4.0", "available under CC BY-NC 4.0"],
    "CC-BY-SA-4.0": ["licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "Licensed under CC BY-SA 4.0", "available under CC BY-SA 4.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3", "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License", "SPDX-License-Identifier: GPL-3.0-only"],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3", "SPDX-License-Identifier: LGPL-3.0-only"],
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "SPDX-License-Identifier: MIT"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"],
}

# Words that tell licences apart, as do numbers; a notice must have those of its template.
NAMES = ["affero", "apache", "attribution", "attribution-noncommercial", "attribution-sharealike", "bsd", "by", "by-nc", "by-sa", "cc", "gnu", "lesser", "mit", "mozilla"]
NUMBERS = r"^\S*\d\S+$|^version \d$"
DENIALS = ["never licensed", "not available", "not licensed", "not released", "not subject"]


def _with_features(rows: DataFrame) -> DataFrame:
    return HashingTF(numFeatures=1 << 14, binary=True, inputCol="grams", outputCol="features").transform(rows)


def words_of(text: Column) -> Column:
    """Lower-cased words of a text; signs that tell versions apart stay in them."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.+-]+|\.+(?=\s|$)"), lambda word: word != "")


def with_pairs(words: Column) -> Column:
    """Words and their pairs of neighbours."""
    pairs = F.transform(F.array(words), lambda w: F.zip_with(w, F.slice(w, 2, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b)))[0]
    return F.concat(words, F.filter(pairs, lambda pair: pair.isNotNull()))


def pieces_of(words: Column, reach: int) -> Column:
    """Pieces of `2 * reach` words, one every `reach` words, so that any `reach`
    neighbouring words are together in one of them."""
    starts = lambda w: F.sequence(F.lit(1), F.greatest(F.size(w) - reach, F.lit(1)), F.lit(reach))
    return F.transform(F.array(words), lambda w: F.transform(starts(w), lambda start: F.slice(w, start, 2 * reach)))[0]


def paragraphs_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc, place, paragraph`: the lines of every text that have a letter."""
    lines = docs.select(F.col(id_col).alias("doc"), F.posexplode(F.split(F.col(text_col), r"[\r\n]+")).alias("place", "paragraph"))
    return lines.where(F.col("paragraph").rlike(r"\p{L}"))


def _templates(spark: SparkSession, notices: dict[str, list[str]]) -> DataFrame:
    rows = [(k + 1, family, text) for k, family in enumerate(sorted(notices)) for text in notices[family]]
    return spark.createDataFrame(rows, "label int, family string, notice string").withColumn("grams", with_pairs(words_of(F.col("notice")))).withColumn(
        "marks", F.filter("grams", lambda gram: gram.isin(NAMES) | gram.rlike(NUMBERS))
    )


@dataclass(frozen=True)
class LicenseModel:
    """`families[k - 1]` is class k; class 0 is text that is no notice. A family
    counts from probability `least` on. No notice has more than `reach` words."""

    families: list[str]
    classifier: LogisticRegressionModel
    least: float
    reach: int
    templates: DataFrame


def fit_license_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: dict[str, list[str]] | None = None,
                      sample_docs: int = 2_000, copies: int = 60) -> LicenseModel:
    """Train on `copies` worn copies of each notice (about one word in eight left
    out, every other one with ordinary words around) and on the paragraphs of about
    `sample_docs` documents that share no pair of words with a notice."""
    notices = notices or NOTICES
    templates = _templates(docs.sparkSession, notices).checkpoint()
    reach = 4 + max(len(text.split()) for texts in notices.values() for text in texts)
    known = [r.gram for r in templates.select(F.explode("grams").alias("gram")).where("gram like '% %'").distinct().collect()]
    plain = (
        paragraphs_of(sample_by_hash(docs.where(F.col(text_col).isNotNull()), sample_docs, text_col), id_col, text_col)
        .select(F.explode(pieces_of(words_of(F.col("paragraph")), reach)).alias("words"))
        .withColumn("grams", with_pairs(F.col("words")))
        .where(~F.arrays_overlap("grams", F.array(*map(F.lit, known))))
        .select(F.lit(0).alias("label"), "words", "grams", F.xxhash64("words").alias("key"))
        .checkpoint()
    )
    longest = plain.where(F.size("words") >= reach).dropDuplicates(["key"]).orderBy("key").limit(copies // 2).collect()
    around = docs.sparkSession.createDataFrame([(2 * k + 2, r.words) for k, r in enumerate(longest)], "copy int, around array<string>")
    cut = F.pmod(F.xxhash64("notice", "copy"), F.lit(reach)).cast("int")  # words before the notice
    words = F.split("notice", " ")
    worn = F.filter(words, lambda word, i: F.pmod(F.xxhash64("copy", i, "notice"), F.lit(8)) > 0)
    positive = (
        templates.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
        .withColumn("worn", F.when(F.col("copy") == 1, words).otherwise(worn))
        .join(F.broadcast(around), "copy", "left")
        .withColumn("around", F.coalesce("around", F.array().cast("array<string>")))
        .withColumn("words", F.concat(F.slice("around", 1, cut), words_of(F.array_join("worn", " ")), F.slice("around", cut + 1, reach)))
        .select("label", with_pairs(F.col("words")).alias("grams"), F.xxhash64("copy", "notice").alias("key"))
    )
    rows = _with_features(plain.drop("words").unionByName(positive)).withColumn("unseen", F.pmod("key", F.lit(5)) == 0)
    model = LogisticRegression(maxIter=40, regParam=0.001, family="multinomial").fit(rows.where("not unseen").select("label", "features"))
    of_plain = model.transform(rows.where("unseen and label = 0")).select((1 - vector_to_array("probability")[0]).alias("p"))
    highest = of_plain.agg(F.max("p")).first()[0]
    return LicenseModel(sorted(notices), model, max(0.5, min(0.95, highest or 0.0)), reach, templates)


def find_licenses(docs: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text", least_likeness: float = 0.5) -> DataFrame:
    """`doc, place, family, probability, likeness, paragraph`: every paragraph that
    has a licence notice, once for each family in it. `likeness` is the share of the
    closest template's words and word pairs that it has.

    Null and empty texts and empty tables have none. Repeated rows are reported
    as often as they stand.
    """
    lines = paragraphs_of(docs, id_col, text_col).withColumn("line", F.monotonically_increasing_id())
    pieces = lines.withColumn("words", F.explode(pieces_of(words_of(F.col("paragraph")), model.reach))).withColumn("grams", with_pairs(F.col("words")))
    guessed = (
        model.classifier.transform(_with_features(pieces))
        .withColumn("probability", F.get(vector_to_array("probability"), F.col("prediction").cast("int")))
        .where((F.col("prediction") > 0) & (F.col("probability") >= model.least))
        .where(~F.arrays_overlap("grams", F.array(*map(F.lit, DENIALS))))
        .select("line", "doc", "place", "paragraph", "grams", F.col("prediction").cast("int").alias("label"), "probability")
    )
    # a row per family, so that each prediction is compared with its own templates
    templates = model.templates.groupBy("label", "family").agg(F.collect_list(F.struct("grams", "marks")).alias("known"))
    share = lambda known: F.size(F.array_intersect(known, F.col("grams"))) / F.size(F.array_distinct(known))
    shares = F.transform("known", lambda known: F.when(F.size(F.array_except(known.marks, F.col("grams"))) == 0, share(known.grams)).otherwise(0.0))
    found = (
        guessed.join(F.broadcast(templates), "label")
        .withColumn("likeness", F.array_max(shares))
        .where(F.col("likeness") >= least_likeness)
        .withColumn("shared", F.array_intersect(F.flatten("known.grams"), F.col("grams")))
        .groupBy("line", "family")
        .agg(F.max(F.struct("likeness", "probability", "shared", "doc", "place", "paragraph")).alias("best"))
        .select("line", "family", "best.*")
    )
    # a piece that begins within a notice can look like a family with a similar wording
    of_line = found.groupBy("line").agg(F.collect_list(F.struct("family", "likeness", "probability", "shared")).alias("all"), F.first(F.struct("doc", "place", "paragraph")).alias("at"))
    covered = lambda one, other: (other.likeness > one.likeness) & (F.size(F.array_except(one.shared, other.shared)) == 0)
    whole = F.filter("all", lambda one: ~F.exists("all", lambda other: covered(one, other)))
    return of_line.select("at.*", F.inline(whole)).select("doc", "place", "family", "probability", "likeness", "paragraph")
