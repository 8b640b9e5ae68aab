"""Toxicity scores of whole texts: boosted trees over dense features, calibrated to probabilities."""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailframes.llm.tables import read_table, stored

# Words that address a reader, in the languages of the corpus.
SECOND_PERSON = frozenset("""you your yours u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos
usted ustedes ti tus vosotros""".split())
# Characters that stand in for letters in disguised words.
DISGUISES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i",
                           "*": "", "-": "", "_": "", ".": ""})
NO_PUNCTUATION = str.maketrans("", "", string.punctuation)
PREFIX = 4
NEAR = 3
WINDOW = 50
FEATURES = ("words", "hits", "density", "weight_density", "distinct", "densest", "addressed", "second_person",
            "capitals", "exclamations", "punctuation", "disguised", "disguised_hits")


def text_features(value: str | None, lexicon: dict[str, float]) -> list[float]:
    """The dense features of one text, in the order of ``FEATURES``.

    ``lexicon`` weighs whole words and word beginnings (written ``abcd*``).  A
    null or empty text has only zeros.
    """
    tokens = (value or "").split()
    if not tokens:
        return [0.0] * len(FEATURES)
    words = [t.strip(string.punctuation) for t in value.lower().split()]
    n, empty = len(words), 0.0
    weights = {i: weight for i, w in enumerate(words)
               if (weight := lexicon.get(w, empty) or lexicon.get(w[:PREFIX] + "*", empty))}
    disguised = disguised_hits = 0
    for i, w in enumerate(words):
        if not w.isalpha() and w[:1].isalpha() and w[-1:].isalpha() and len(w) < 30:
            plain = w.translate(DISGUISES)
            disguised += plain.isalpha()
            disguised_hits += i not in weights and plain in lexicon
    places = np.fromiter(weights, dtype=np.int64, count=len(weights))
    densest = int((np.searchsorted(places, places + WINDOW) - np.arange(len(places))).max()) if len(places) else 0
    addressed = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - NEAR):i + NEAR + 1]) for i in weights)
    chars = len(value)
    marks = chars - len(value.translate(NO_PUNCTUATION))
    return [math.log1p(n), float(len(weights)), len(weights) / n, sum(weights.values()) / n,
            float(len({words[i] for i in weights})), float(densest), float(addressed),
            sum(w in SECOND_PERSON for w in words) / n, sum(t.isupper() and len(t) > 1 for t in tokens) / n,
            value.count("!") / n, marks / chars, disguised / n, float(disguised_hits)]


def feature_column(text: str, lexicon: dict[str, float]) -> Column:
    """``text_features`` of a text column, in Arrow batches."""
    @F.pandas_udf("array<double>")
    def features(values: pd.Series) -> pd.Series:
        return values.map(lambda v: text_features(v, lexicon))
    return features(F.col(text).cast("string"))


def learn_lexicon(labelled: DataFrame, text: str, label: str, evidence: float = 10.0,
                  size: int = 5000) -> dict[str, float]:
    """Terms that mark label 1, with their log odds.

    Terms are words and word beginnings.  One is kept if the labels of the rows
    that hold it would be a surprise of more than ``evidence`` nats at the
    overall rate of label 1; at most the ``size`` strongest are kept.
    """
    words = F.filter(F.split(F.lower(F.col(text)), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    terms = F.array_distinct(F.concat(words, F.transform(words, lambda w: F.concat(w.substr(1, PREFIX), F.lit("*")))))
    rate = labelled.agg(F.avg(label)).first()[0]
    share = (F.col("ones") + 0.0) / F.col("rows")
    surprise = F.col("rows") * (share * F.log(share / rate)
                                + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - rate))).otherwise(0.0))
    found = (labelled.select(F.explode(terms).alias("term"), F.col(label).alias("label"))
             .groupBy("term").agg(F.count("*").alias("rows"), F.sum("label").alias("ones"))
             .where(share > rate).withColumn("surprise", surprise).where(F.col("surprise") > evidence)
             .orderBy(F.desc("surprise"), "term").limit(size)
             .select("term", F.log((F.col("ones") + 0.5) / (F.col("rows") - F.col("ones") + 0.5) * (1 - rate) / rate)))
    return dict(map(tuple, found.collect()))


@dataclass
class ToxicityModel:
    """A lexicon, the trees and their calibration; without trees, every text gets ``prior``."""

    lexicon: dict[str, float]
    trees: PipelineModel | None
    prior: float

    def score(self, df: DataFrame, text: str = "text", into: str = "toxicity") -> DataFrame:
        """``df`` with the probability of label 1 for each whole text in column ``into``.

        A null text scores as an empty one.  All rows and other columns stay; a
        column that is already named ``into`` is replaced.
        """
        if self.trees is None:
            return df.withColumn(into, F.lit(self.prior))
        kept = [c for c in df.columns if c != into]
        rows = df.select(F.struct(*kept).alias("row"), array_to_vector(feature_column(text, self.lexicon)).alias("features"))
        raw = vector_to_array("probability")[1]
        # Calibration has steps; a trace of the trees' own probability keeps the order within a step.
        return (self.trees.transform(rows)
                .select("row.*", (0.999 * F.least(F.greatest("calibrated", F.lit(0.0)), F.lit(1.0)) + 0.001 * raw)
                        .alias(into)))


def fit(labelled: DataFrame, text: str = "text", label: str = "label", id_col: str = "doc_id",
        max_rows: int = 20_000, seed: int = 7) -> ToxicityModel:
    """Fit the lexicon, the trees and the calibration on labelled texts.

    The fit is bounded: of more than ``max_rows`` labelled rows, those with the
    smallest hash of their id are used.  A quarter of them calibrates the trees
    and takes no part in growing them.  Rows without a label or text are left
    out.  With one class only, every text gets that class's rate.
    """
    rows = (labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull())
            .select(F.col(text).alias("text"), F.col(label).cast("double").alias("label"),
                    F.xxhash64(F.col(id_col).cast("string"), F.lit(seed)).alias("place")))
    chosen = rows.select("place").orderBy("place").limit(max_rows).agg(F.max("place"), F.count("*")).first()
    if chosen[1] == max_rows:
        rows = rows.where(F.col("place") <= chosen[0])
    rows = stored(rows, "toxicity-training")
    classes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(classes) < 2:
        return ToxicityModel({}, None, float(next(iter(classes), 0.0)))
    held = F.pmod("place", F.lit(4)) == 0
    lexicon = learn_lexicon(rows.where(~held), "text", "label")
    features = stored(rows.select("label", held.alias("held"), feature_column("text", lexicon).alias("features")),
                      "toxicity-features").withColumn("features", array_to_vector("features")).coalesce(4)
    trees = GBTClassifier(maxDepth=3, maxIter=20, stepSize=0.3, seed=seed).fit(features.where(~F.col("held")))
    calibrated = IsotonicRegression(featuresCol="probability", featureIndex=1, predictionCol="calibrated").fit(
        trees.transform(features.where("held")).select("label", "probability"))
    return ToxicityModel(lexicon, PipelineModel([trees, calibrated]), 0.0)


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all ids, whose labels no fit may read."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_labels(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """The model fitted on the labelled documents that are not held out."""
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("toxic").alias("label")).where(~held_out())
    return fit(read_table(spark, sf_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The toxicity of every document, from trees fitted on the labels that are not held out."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = fit_on_labels(spark, sf_dir).score(documents, into="score")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
