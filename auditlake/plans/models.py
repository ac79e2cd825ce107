"""Learned and fitted views: entity risk segments, next-quarter score
forecasts, suggested severities and overdue likelihoods.

Models are Spark ML estimators fitted on whole tables; features are built
with built-in expressions. The forecast needs no iterative model: a
least-squares line per entity is a handful of sums, aggregated map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    HashingTF, IDF, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window, functions as F

from auditlake.functions import reporting_date, word_tokens
from auditlake.operators.similarity import finding_text
from auditlake.sources.files import parquet_scan, parquet_sink
from auditlake.sources.lake import scratch_root

SEVERITIES = ["Critical", "High", "Medium", "Low"]
SEGMENT_LABELS = ["low", "moderate", "elevated", "high"]
SEED = 7


def fitted(pipeline: Pipeline, df: DataFrame) -> PipelineModel:
    """Fit ``pipeline`` on ``df``, save the model under the session's
    checkpoint folder and return the saved copy.

    A model straight from ``fit`` keeps its training summary, which holds
    the session; once the session has used an ``Observation`` it can no
    longer be shipped to tasks. The reloaded model has no summary, and the
    saved copy records exactly what scored the rows.
    """
    path = f"{scratch_root(df.sparkSession)}/model"
    pipeline.fit(df).save(path)
    return PipelineModel.load(path)


def entity_risk_segments(gold: DataFrame, k: int = 4, seed: int = SEED) -> DataFrame:
    """Cluster entities into ``k`` risk profiles by band averages, risk
    counts and finding counts (standardised; a missing average counts as 0
    with a flag). Segments are numbered 1..k by rising mean current score of
    their members and labelled low to high."""
    avgs = ["risk_score_avg_current", "risk_score_avg_3m_ago", "risk_score_avg_6m_ago",
            "risk_score_avg_12m_ago"]
    counts = ["total_risks", "high_risk_count", "amber_findings_count", "open_findings_count"]
    feats = gold.select(
        "entity_id", "entity_name", "business_unit", "region", "entity_type", "risk_score_avg_current",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(f"__{c}") for c in avgs],
        *[F.col(c).isNull().cast("double").alias(f"__missing_{c}") for c in avgs],
        *[F.coalesce(F.col(c), F.lit(0)).cast("double").alias(f"__{c}") for c in counts])
    cols = [f"__{c}" for c in avgs] + [f"__missing_{c}" for c in avgs] + [f"__{c}" for c in counts]
    model = fitted(Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="__raw"),
        StandardScaler(inputCol="__raw", outputCol="__features", withMean=True, withStd=True),
        KMeans(featuresCol="__features", predictionCol="__cluster", k=k, seed=seed),
    ]), feats)
    assigned = model.transform(feats)
    order = (assigned.groupBy("__cluster")
             .agg(F.avg(F.coalesce("risk_score_avg_current", F.lit(0.0))).alias("__mean"))
             .withColumn("segment", F.row_number().over(Window.orderBy("__mean", "__cluster")).cast("long")))
    labels = F.array(*[F.lit(x) for x in SEGMENT_LABELS])
    label = F.when(F.col("segment") <= F.size(labels), F.element_at(labels, F.col("segment").cast("int")))
    return (assigned.join(F.broadcast(order.select("__cluster", "segment")), "__cluster")
            .select("entity_id", "entity_name", "business_unit", "region", "entity_type", "segment",
                    label.alias("segment_label")))


def quarter_index(date_col: str) -> F.Column:
    """Quarters since year 0: 4 * year + quarter - 1."""
    return F.year(date_col) * 4 + F.quarter(date_col) - 1


def risk_score_forecast(assessments: DataFrame, as_of: dt.date | str | None = None,
                        min_quarters: int = 2) -> DataFrame:
    """Next-quarter average score per entity from a least-squares line
    through its quarterly averages up to the reporting date, kept within
    the score range 1-10. Entities with fewer than ``min_quarters`` quarters
    get their last quarterly average as the forecast."""
    d = reporting_date(as_of)
    known = assessments.where(F.col("entity_id").isNotNull() & F.col("risk_score").isNotNull()
                              & F.col("assessment_date").isNotNull() & (F.col("assessment_date") <= d))
    quarterly = (known.groupBy("entity_id", quarter_index("assessment_date").alias("q"))
                 .agg(F.avg("risk_score").alias("y")))
    nxt = quarter_index_of(d) + 1
    x = F.col("q") - F.lit(nxt)
    fit = quarterly.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum("y").alias("sy"),
        F.sum(x * x).alias("sxx"), F.sum(x * F.col("y")).alias("sxy"),
        F.max(F.struct("q", "y")).alias("__last"))
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when((F.col("n") >= min_quarters) & (denom != 0),
                   (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom)
    intercept = (F.col("sy") - F.coalesce(slope, F.lit(0.0)) * F.col("sx")) / F.col("n")
    forecast = F.when(slope.isNotNull(), intercept).otherwise(F.col("__last.y"))
    return fit.select(
        "entity_id", F.col("n").cast("long").alias("quarters"),
        F.col("__last.y").alias("last_quarter_avg"), slope.alias("slope_per_quarter"),
        F.least(F.lit(10.0), F.greatest(F.lit(1.0), forecast)).alias("forecast_next_quarter"))


def quarter_index_of(d: F.Column) -> F.Column:
    return F.year(d) * 4 + F.quarter(d) - 1


def _beats_guessing(scored: DataFrame, most_common: float) -> tuple[float, float, bool]:
    """Share of right predictions, share of the label ``most_common``, and
    whether the first exceeds the second by more than two standard errors of
    their difference on these rows."""
    right = (F.col("__pred") == F.col("__label")).cast("double")
    guess = (F.col("__label") == most_common).cast("double")
    r = scored.agg(F.avg(right), F.avg(guess), F.stddev(right - guess), F.count(F.lit(1))).first()
    accuracy, share, spread, rows = r[0] or 0.0, r[1] or 0.0, r[2] or 0.0, r[3]
    return accuracy, share, rows > 1 and accuracy - share > 2 * spread / rows ** 0.5


def _text_features(df: DataFrame) -> DataFrame:
    return df.withColumn("__words", word_tokens(finding_text()))


def finding_severity_classifier(latest: DataFrame, seed: int = SEED,
                                holdout: float = 0.2) -> tuple[DataFrame, float]:
    """Suggest a severity for findings recorded as Unknown, learned from the
    words of titles and descriptions of findings with a known severity.

    Returns one row per such finding (finding_id, suggested_severity,
    confidence, held_out_accuracy, most_common_share) and the accuracy on a
    held-out fifth of the labelled findings. Where that is not clearly above
    the share of the most common severity, words say nothing about severity:
    suggestion and confidence are then NULL, and the two shares show why. The
    model used for suggestions is refitted on all labelled findings.
    """
    data = _text_features(latest.select("finding_id", "finding_title", "finding_description",
                                        "finding_severity"))
    labelled = data.where(F.col("finding_severity").isin(SEVERITIES)).withColumn(
        "__label", F.array_position(F.array(*[F.lit(s) for s in SEVERITIES]), F.col("finding_severity"))
        .cast("double") - 1)

    def pipeline():
        return Pipeline(stages=[
            HashingTF(inputCol="__words", outputCol="__tf", numFeatures=1 << 18),
            IDF(inputCol="__tf", outputCol="__features"),
            NaiveBayes(featuresCol="__features", labelCol="__label", predictionCol="__pred",
                       probabilityCol="__prob", rawPredictionCol="__raw", modelType="multinomial"),
        ])

    unknown = data.where(F.col("finding_severity") == "Unknown")
    names = F.array(*[F.lit(s) for s in SEVERITIES])
    train, test = labelled.randomSplit([1 - holdout, holdout], seed=seed)
    counts = train.groupBy("__label").count().orderBy(F.desc("count"), "__label").first()
    accuracy, share, useful = 0.0, 0.0, False
    if counts is not None:
        accuracy, share, useful = _beats_guessing(fitted(pipeline(), train).transform(test), counts["__label"])
    if useful:
        out = fitted(pipeline(), labelled).transform(unknown).select(
            "finding_id", F.element_at(names, F.col("__pred").cast("int") + 1).alias("suggested_severity"),
            F.array_max(vector_to_array("__prob")).alias("confidence"))
    else:
        out = unknown.select("finding_id", F.lit(None).cast("string").alias("suggested_severity"),
                             F.lit(None).cast("double").alias("confidence"))
    return (out.withColumns({"held_out_accuracy": F.lit(accuracy), "most_common_share": F.lit(share)}), accuracy)


def overdue_likelihood_model(latest: DataFrame, audits: DataFrame, entities: DataFrame,
                             as_of: dt.date | str | None = None, seed: int = SEED,
                             holdout: float = 0.2) -> tuple[DataFrame, float]:
    """Score each open finding by its likelihood of missing its due date.

    A finding whose due date has passed has missed it: 1.0. For the others a
    logistic regression is learned from closed findings with both dates
    (late = closed after due) on severity, RAG, the audit's type, the
    entity's business unit and region, and the planned days to the due date.
    These are joined once and kept in the checkpoint folder, since learning
    reads them many times.
    Returns the scores (finding_id, overdue_probability, already_overdue) and
    how well the model ranks held-out closed findings: the area under its ROC
    curve, 0.5 for a ranking by chance.
    """
    d = reporting_date(as_of)
    audit_side = (audits.groupBy("audit_id").agg(F.max("audit_type").alias("audit_type"),
                                                 F.max("entity_id").alias("entity_id")))
    entity_side = (entities.groupBy("entity_id").agg(F.max("business_unit").alias("business_unit"),
                                                     F.max("region").alias("region")))
    base = (latest.join(audit_side, "audit_id", "left").join(entity_side, "entity_id", "left")
            .select("finding_id", "finding_status", "finding_severity", "finding_rag_status",
                    "opened_date", "due_date", "closed_date",
                    *[F.coalesce(F.col(c), F.lit("Unknown")).alias(c)
                      for c in ("audit_type", "business_unit", "region")],
                    F.coalesce(F.datediff("due_date", "opened_date"), F.lit(0)).cast("double").alias("__planned")))
    features = f"{scratch_root(latest.sparkSession)}/features"
    parquet_sink(base, features)
    base = parquet_scan(latest.sparkSession, features)
    cats = ["finding_severity", "finding_rag_status", "audit_type", "business_unit", "region"]

    def pipeline():
        return Pipeline(stages=[
            StringIndexer(inputCols=cats, outputCols=[f"__{c}_i" for c in cats], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"__{c}_i" for c in cats], outputCols=[f"__{c}_v" for c in cats],
                          handleInvalid="keep"),
            VectorAssembler(inputCols=[f"__{c}_v" for c in cats] + ["__planned"], outputCol="__features"),
            LogisticRegression(featuresCol="__features", labelCol="__label", predictionCol="__pred",
                               probabilityCol="__prob", rawPredictionCol="__raw", maxIter=50, regParam=0.01),
        ])

    closed = (base.where((F.col("finding_status") == "Closed") & F.col("closed_date").isNotNull()
                         & F.col("due_date").isNotNull())
              .withColumn("__label", (F.col("closed_date") > F.col("due_date")).cast("double")))
    train, test = closed.randomSplit([1 - holdout, holdout], seed=seed)
    ranking = BinaryClassificationEvaluator(rawPredictionCol="__raw", labelCol="__label")
    auc = ranking.evaluate(fitted(pipeline(), train).transform(test))
    model = fitted(pipeline(), closed)
    passed = F.coalesce(F.col("due_date") < d, F.lit(False))
    out = model.transform(base.where(F.col("finding_status") != "Closed")).select(
        "finding_id", F.when(passed, F.lit(1.0)).otherwise(vector_to_array("__prob")[1]).alias("overdue_probability"),
        passed.alias("already_overdue"))
    return out, auc
