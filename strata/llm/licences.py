"""Finding licence notices with a trained paragraph classifier.

A logistic regression over word n-grams names the licence family of each paragraph,
or 'none'. Its probabilities are calibrated on notices and whole families that were held
back in training, so that a licence without templates is 'unknown' rather than the family
most like it; a comparison with the family's templates confirms every prediction.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import read_table

#: Short notices by which works name their licence.
TEMPLATES = {
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License 2.0."],
    "cc-by": ["This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0."],
    "cc-by-sa": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "Licensed under CC BY-SA 4.0."],
    "cc-by-nc": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Licensed under CC BY-NC 4.0."],
    "cc0": ["To the extent possible under law, the author has waived all copyright and related rights to this work.", "Released under CC0 1.0."],
}
#: Sentences that share words with notices but are none.
OTHERS = [
    "The new version of the software was released in March.", "He lost his driving license after the accident.", "The general public is free to visit the garden.",
    "Version 2.0 of the plan is under review.", "A copy of the letter is in the file.", "This work was done under difficult terms.", "You may use the car and the house.",
    "The fishing licence costs ten pounds a year.", "The use of force is not permitted.", "The source of the river is in the mountains.", "Apache helicopters flew over the village.",
    "The students of MIT and the public met under the bridge.", "It is what it is, and that is the end of it.", "In the event of rain, the match is moved to Sunday.",
]
NONE = "none"
FOLDS = 3  # each holds back a third of the families, and one form of every other notice
#: A line break with the spaces before it and the comment mark after it.
BREAK = r"(?<![ \t\r])[ \t\r]*\n[ \t]*(?:/?\*+/?|//+|#+|;+|--+|%+|>+)?[ \t]*"
#: A line as long as wrapped text has them that ends within a sentence, before a line that isn't blank.
WRAPPED = r"(?md)^([^\n]{30,120})(?<![.!?:;。！？])\n(?!\n|\z)"
WORDS = r"[^\p{L}\p{N}.-]+|\.(?=\s|$)"


def training_rows(spark: SparkSession) -> DataFrame:
    """Every notice and other sentence whole, and without its first or last fifth, as notices are often cut."""
    rows = spark.createDataFrame([(f, t) for f, ts in {**TEMPLATES, NONE: OTHERS}.items() for t in ts], "family string, paragraph string")
    words = F.split("paragraph", " ")
    cut = F.floor(F.size(words) / 5).cast("int")
    forms = F.array(words, F.slice(words, cut + 1, F.size(words)), F.slice(words, F.lit(1), F.size(words) - cut))
    return rows.select("family", F.posexplode(forms).alias("form", "w")).groupBy("family", F.array_join("w", " ").alias("paragraph")).agg(F.min("form").alias("form"))


def paragraphs(text: Column) -> Column:
    """The paragraphs of a text: its lines, where those that were wrapped, also inside comments, are one again."""
    return F.split(F.regexp_replace(F.regexp_replace(text, BREAK, "\n"), WRAPPED, "$1 "), "\n")


class LicenceModel(NamedTuple):
    classifier: PipelineModel
    slope: float  # calibrated log-odds are slope * log-odds + shift
    shift: float


def train(spark: SparkSession) -> LicenceModel:
    """Fit the classifier on the templates, and calibrate it on what classifiers fitted without some of them say of the rest."""
    rows, families, cases = training_rows(spark).coalesce(1).sort("family", "paragraph").cache(), list(TEMPLATES), []
    for k in range(FOLDS):
        held = F.col("family").isin(families[k::FOLDS]) | (F.col("form") == k)
        said = classify(fit(rows.where(~held)), rows.where(held).withColumnRenamed("family", "actual"))
        cases += said.where(F.col("family") != NONE).select(log_odds("probability"), (F.col("family") == F.col("actual")).cast("double")).collect()
    right = sum(c[1] for c in cases)
    weighted = [(float(odds), ok, 1 / (right if ok else len(cases) - right)) for odds, ok in cases]  # right and wrong names count the same
    seen = spark.createDataFrame(weighted, "odds double, label double, weight double").coalesce(1).withColumn("features", array_to_vector(F.array("odds")))
    line = LogisticRegression(regParam=0.01, weightCol="weight").fit(seen)
    model = LicenceModel(fit(rows), float(line.coefficients[0]), float(line.intercept))
    rows.unpersist()
    return model


def fit(rows: DataFrame) -> PipelineModel:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="paragraph", outputCol="one", pattern=WORDS),
        NGram(n=2, inputCol="one", outputCol="two"),
        SQLTransformer(statement="SELECT *, concat(one, two) AS grams FROM __THIS__"),
        CountVectorizer(inputCol="grams", outputCol="features", binary=True),
        StringIndexer(inputCol="family", outputCol="label", handleInvalid="keep", stringOrderType="alphabetAsc"),
        LogisticRegression(regParam=0.01, maxIter=60, family="multinomial"),
    ]).fit(rows)


def classify(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the most probable family of their paragraph and its probability."""
    *steps, indexer, regression = model.stages
    for step in [*steps, regression]:
        rows = step.transform(rows)
    family = F.element_at(F.array(*map(F.lit, [*indexer.labels, NONE])), (F.col("prediction") + 1).cast("int"))
    return rows.withColumn("family", family).withColumn("probability", F.array_max(vector_to_array("probability")))


def log_odds(probability: str) -> Column:
    return F.ln(F.col(probability) / F.greatest(1 - F.col(probability), F.lit(1e-12)))


def scan_licences(docs: DataFrame, model: LicenceModel, least: float = 0.5, alike: float = 0.5) -> DataFrame:
    """The licences of every document: doc_id, licence, probability, notices, licences, unknown_notices.

    A notice may be wrapped over several lines. A paragraph names a licence if its family has a calibrated
    probability of at least ``least`` and the paragraph holds at least the share ``alike`` of the word
    pairs of one of the family's templates; notice-like paragraphs that fail either test
    are 'unknown'. ``licences`` has every named licence of the document with its best
    probability, the most probable first; ``licence`` is the first of them, 'unknown' if the
    document only has unknown notices, or null without any. ``notices`` counts both kinds.
    Null and empty texts have none; rows that share a doc_id are taken for one document.
    """
    spark = docs.sparkSession
    scored = docs.select("doc_id", F.explode_outer(paragraphs(F.col("text"))).alias("paragraph")).withColumn("paragraph", F.coalesce("paragraph", F.lit("")))
    scored = classify(model.classifier, scored)
    templates = spark.createDataFrame([(f, t) for f, ts in TEMPLATES.items() for t in ts], "family string, paragraph string")
    for step in model.classifier.stages[:2]:
        templates = step.transform(templates)
    pairs = {f: [r["two"] for r in rows] for f, rows in _by_family(templates.select("family", "two").collect()).items()}
    known = F.create_map(*[x for f, two in pairs.items() for x in (F.lit(f), F.array(*[F.array(*map(F.lit, t)) for t in two]))])
    probability = 1 / (1 + F.exp(-(model.slope * log_odds("probability") + model.shift)))
    similarity = F.array_max(F.transform(F.element_at(known, F.col("family")), lambda t: F.size(F.array_intersect(t, F.col("two"))) / F.size(t)))
    found = (
        scored.select("doc_id", "two", "family", probability.alias("probability"))
        .withColumn("similarity", F.when(F.col("family") != NONE, similarity))
    )
    named = (F.col("probability") >= least) & (F.col("similarity") >= alike)
    notice = F.when(named, F.struct(F.lit(1).alias("named"), "probability", F.col("family").alias("licence"))).when(
        F.col("similarity") >= alike / 2, F.struct(F.lit(0).alias("named"), "probability", F.lit("unknown").alias("licence"))
    )
    best = [F.struct(F.max(F.when(named & (F.col("family") == f), F.col("probability"))).alias("probability"), F.lit(f).alias("licence")) for f in TEMPLATES]
    each = F.sort_array(F.filter(F.array(*best), lambda x: x["probability"].isNotNull()), asc=False)
    return (
        found.groupBy("doc_id")
        .agg(F.max(notice).alias("best"), F.count(notice).alias("notices"), each.alias("licences"), F.count(F.when(notice["named"] == 0, 1)).alias("unknown_notices"))
        .select("doc_id", "best.licence", "best.probability", "notices", F.transform("licences", lambda x: F.struct(x["licence"], x["probability"])).alias("licences"), "unknown_notices")
    )


def _by_family(rows: list) -> dict[str, list]:
    return {f: [r for r in rows if r["family"] == f] for f in dict.fromkeys(r["family"] for r in rows)}


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of every stored document."""
    return scan_licences(read_table(spark, tables_dir, "documents"), train(spark))
