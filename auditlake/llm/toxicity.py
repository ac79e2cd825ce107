"""Toxicity of texts by gradient-boosted trees over dense features.

A lexicon of words and word beginnings that mark toxic documents is learned
from labels. Features of a text are how dense and how strong its hits are,
how near they stand to the second person, and its rates of capitals, loud
punctuation and disguised words. Boosted trees turn them into a score and an
isotonic fit on documents the trees have not seen into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, functions as F

from auditlake.sources.lake import checkpoint_root, scratch_root

# Labelled documents the model is fitted on at most.
SAMPLE_DOCUMENTS = 6_000

# Of each label at least so many are taken, or all, however rare the label is.
LEAST_OF_LABEL = 300

# Beginnings of these lengths count as terms beside whole words.
STEM_LENGTHS = (4, 5, 6, 7, 8)

# A term enters the lexicon when it stands in this many toxic documents at
# least, as a number and as a share of them, and when toxic documents hold it
# so many times as often as others.
LEAST_TOXIC = 3
LEAST_SHARE = 0.01
LEAST_RATIO = 12.0

# Parts of the sample; each part's features come from the others' lexicon.
FOLDS = 4

# Words that address the reader, in English, French, German and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch euer ti tú tus "
    "usted ustedes vosotros".split())
NEAR_WORDS = 5

WORD = re.compile(r"[^\W\d_]+")
DISGUISED = re.compile(r"[^\W\d_]+(?:[0-9@$!*.+_-][^\W\d_]+)+")
DISGUISES = str.maketrans("013457@$!+", "oieastasit", "*.-_")

FEATURES = ["hit_density", "hits", "strongest", "distinct_hits", "near_second_person", "second_person", "capitals",
            "shouted_words", "loud_punctuation", "disguised", "disguised_hits"]
REMEMBERED_WORDS = 400_000

VECTOR, SCORE = "__tox_features", "__tox_score"


class Lexicon(dict):
    """Weight of every word met: that of the word itself or of its longest
    known beginning, else 0."""

    def __init__(self, terms: dict[str, float]) -> None:
        self.terms = terms

    def __missing__(self, word: str) -> float:
        found = self.terms.get(word + " ")
        if found is None:
            found = next((w for n in reversed(STEM_LENGTHS) if (w := self.terms.get(word[:n])) is not None and len(word) >= n), 0.0)
        self[word] = found
        return found


def features_of(text: str | None, lexicon: Lexicon) -> list[float]:
    """Features of one whole text in the order of ``FEATURES``; zeros for NULL and empty texts."""
    text = text or ""
    lower = text.lower()
    words = WORD.findall(lower)
    weights = list(map(lexicon.__getitem__, words))
    hits = [i for i, w in enumerate(weights) if w] if any(weights) else []
    addressed = len(words) - len([w for w in words if w not in SECOND_PERSON])
    near = sum(any(w in SECOND_PERSON for w in words[max(0, i - NEAR_WORDS):i + NEAR_WORDS + 1]) for i in hits)
    disguised = DISGUISED.findall(lower) if re.search(r"[^\W\d_][0-9@$!*+_-][^\W\d_]", lower) else []
    unmasked = sum(lexicon[w.translate(DISGUISES)] > 0 for w in disguised)
    n, chars = max(len(words), 1), max(len(text), 1)
    capitals = sum(map(len, re.findall(r"[A-Z]+", text)))
    shouted = len(re.findall(r"\b[A-Z]{3,}\b", text))
    return [100 * len(hits) / n, math.log1p(len(hits)), max(weights, default=0.0), float(len({words[i] for i in hits})),
            near / max(len(hits), 1), 100 * addressed / n, capitals / chars, shouted / n,
            100 * (text.count("!") + text.count("?")) / chars, 100 * len(disguised) / n, float(unmasked)]


def learned_terms(counts: pd.DataFrame, toxic: int, clean: int) -> dict[str, float]:
    """Terms that mark toxic documents, with their log odds. ``counts`` has the
    number of toxic and clean documents that hold each term."""
    rate = (counts["toxic"] + 0.5) / (toxic + 1) / ((counts["clean"] + 0.5) / (clean + 1))
    kept = (counts["toxic"] >= max(LEAST_TOXIC, LEAST_SHARE * toxic)) & (rate >= LEAST_RATIO)
    return dict(zip(counts["term"][kept], np.log(rate[kept])))


@dataclass
class ToxicityModel:
    """Lexicon terms and the fitted trees with their isotonic steps. Without
    trees, when the labels held a single class or none, every text scores
    ``base``, the share of toxic labels."""

    terms: dict[str, float]
    trees: PipelineModel | None
    base: float


def _terms(text: str) -> Column:
    """Distinct words of a text, each marked by a space behind it, and their beginnings."""
    words = F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != ""))
    stems = [F.transform(F.filter(words, lambda w, n=n: F.length(w) >= n), lambda w, n=n: F.substr(w, F.lit(1), F.lit(n)))
             for n in STEM_LENGTHS]
    return F.array_distinct(F.concat(F.transform(words, lambda w: F.concat(w, F.lit(" "))), *stems))


def _place() -> Column:
    """The hash of a text as a number from 0 to 1."""
    return F.shiftrightunsigned(F.xxhash64("text"), 11) / F.lit(float(2**53))


def _share_taken(known: DataFrame, sample_documents: int) -> Column:
    """Share of the rows with a row's label that the sample takes."""
    of_label = dict(known.groupBy("toxic").count().collect())
    share = sample_documents / max(sum(of_label.values()), 1)
    taken = F.lit(0.0)
    for label, n in of_label.items():
        taken = F.when(F.col("toxic") == label, F.lit(max(share, LEAST_OF_LABEL / n))).otherwise(taken)
    return taken


def _labelled_sample(docs: DataFrame, labels: DataFrame, key: str, sample_documents: int) -> DataFrame:
    """The sample of documents whose labels are in another table. Labels meet
    one number per document first, so only texts in the sample are joined."""
    placed = docs.select(key, _place().alias("place")).join(labels, key)
    taken = _share_taken(placed, sample_documents)
    chosen = labels.join(F.broadcast(placed.where(F.col("place") < taken).select(key).distinct()), key, "left_semi")
    return docs.join(F.broadcast(chosen), key).where(_place() < taken).select("text", "toxic")


def fit_toxicity_model(labelled: DataFrame, text: str = "text", toxic: str = "toxic",
                       sample_documents: int = SAMPLE_DOCUMENTS, labels: DataFrame | None = None,
                       key: str = "doc_id") -> ToxicityModel:
    """Fit a model on documents labelled 1 (toxic) or 0, in their own column or
    in the table ``labels`` under the same ``key``.

    About ``sample_documents`` rows are taken by a hash of their text, all of
    them when there are fewer, and at least ``LEAST_OF_LABEL`` of each label. The features of each part of the sample come
    from the lexicon of the other parts, so the trees learn what hits are
    worth in unseen texts; the isotonic fit uses one part that they were not
    grown on. Rows with a NULL text or label teach nothing.
    """
    spark = labelled.sparkSession
    checkpoint_root(spark)
    label = F.col(toxic).cast("int").alias("toxic")
    if labels is None:
        known = labelled.select(F.col(text).alias("text"), label).where("text IS NOT NULL AND toxic IN (0, 1)")
        sample = known.where(_place() < _share_taken(known, sample_documents))
    else:
        sample = _labelled_sample(labelled.select(key, F.col(text).alias("text")).where("text IS NOT NULL"),
                                  labels.select(key, label).where("toxic IN (0, 1)"), key, sample_documents)
    sample = sample.withColumn("fold", F.pmod(F.hash("text"), F.lit(FOLDS))).checkpoint()
    per_fold = [F.count_if((F.col("fold") == f) & (F.col("toxic") == t)).alias(f"{name}{f}")
                for f in range(FOLDS) for t, name in ((1, "toxic"), (0, "clean"))]
    sizes = sample.agg(*per_fold).toPandas().iloc[0]
    n_toxic, n_clean = (int(sum(sizes[f"{name}{f}"] for f in range(FOLDS))) for name in ("toxic", "clean"))
    base = n_toxic / max(n_toxic + n_clean, 1)
    if not n_toxic or not n_clean:
        return ToxicityModel({}, None, base)
    in_toxic = sum(F.col(f"toxic{f}") for f in range(FOLDS))
    counts = (sample.select("fold", "toxic", F.explode(_terms("text")).alias("term")).groupBy("term").agg(*per_fold)
              .where(in_toxic >= max(LEAST_TOXIC, LEAST_SHARE * n_toxic)).toPandas())

    def lexicon(without: int | None) -> dict[str, float]:
        kept = [f for f in range(FOLDS) if f != without]
        seen = pd.DataFrame({"term": counts["term"], **{k: counts[[f"{k}{f}" for f in kept]].sum(axis=1) for k in ("toxic", "clean")}})
        return learned_terms(seen, *(sum(sizes[f"{k}{f}"] for f in kept) for k in ("toxic", "clean")))

    lexicons = spark.sparkContext.broadcast([lexicon(f) for f in range(FOLDS)])

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = [Lexicon(terms) for terms in lexicons.value]
        for rows in batches:
            yield pd.DataFrame({"toxic": rows["toxic"], "fold": rows["fold"],
                                "features": [features_of(t, own[f]) for t, f in zip(rows["text"], rows["fold"])]})

    rows = (sample.mapInPandas(measured, "toxic int, fold int, features array<double>")
            .withColumn(VECTOR, array_to_vector("features")).drop("features").coalesce(4).checkpoint())
    grown, held = rows.where(F.col("fold") > 0), rows.where(F.col("fold") == 0)
    if grown.select("toxic").distinct().count() < 2:
        grown = held = rows
    trees = GBTClassifier(featuresCol=VECTOR, labelCol="toxic", predictionCol="__tox_class", maxDepth=3, maxIter=15, seed=3)
    trees = trees.setProbabilityCol("__tox_trees").setRawPredictionCol("__tox_margin").fit(grown)
    steps = IsotonicRegression(featuresCol="__tox_trees", featureIndex=1, labelCol="toxic", predictionCol=SCORE)
    steps = steps.fit(trees.transform(held))
    path = f"{scratch_root(spark)}/toxicity"
    PipelineModel([trees, steps]).save(path)
    return ToxicityModel(lexicon(None), PipelineModel.load(path), base)


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add ``score`` (0 to 1, the likelihood that a document is labelled
    toxic) for each whole text. NULL and empty texts are scored like any text
    without words."""
    if model.trees is None:
        return docs.withColumn(score, F.lit(model.base))
    terms = docs.sparkSession.sparkContext.broadcast(model.terms)

    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(terms.value)
        for texts in batches:
            out = []
            for t in texts:
                if len(lexicon) > REMEMBERED_WORDS:
                    lexicon.clear()
                out.append(features_of(t, lexicon))
            yield pd.Series(out)

    features = F.pandas_udf(measured, "array<double>")(text)
    scored = model.trees.transform(docs.withColumn(VECTOR, array_to_vector(features)))
    return scored.withColumn(score, F.least(F.greatest(SCORE, F.lit(0.0)), F.lit(1.0))).select(
        *[c for c in docs.columns if c != score], score)
