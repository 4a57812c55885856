"""Learned helpers for reviewers, trained and applied with Spark ML.

* ``review_mistake_model`` scores unreviewed regular answers by the chance
  that review finds a mistake, so risky work can be reviewed first.
* ``complaint_group_classifier`` suggests a complaint group for negative
  ratings that carry a comment but no chosen group.

Features are built with DataFrame aggregations and joins; training and scoring
run as distributed Spark ML stages.  Evaluation holds out a fifth of the
labelled rows chosen by a hash of their identity, never by label.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewdesk.functions.lineage import materialize



def holdout(key: Column, parts: int = 5) -> Column:
    """True for the held-out fifth: a fixed hash of the row's identity, independent of labels."""
    return F.pmod(F.xxhash64(key), F.lit(parts)) == 0


# Review mistakes -------------------------------------------------------------
FOLDS = 5
PRIOR_WEIGHT = 5.0
MODEL_FEATURES = [
    "worker_clean_rate",
    "worker_mean_correctness",
    "worker_mean_design",
    "worker_reviewed_log",
    "is_operator",
    "popularity_log",
]


def _question_rows(regular: DataFrame) -> DataFrame:
    """One row per distinct regular question: worker, role flag, scores and split."""
    per_q = regular.groupBy("question_uuid").agg(
        F.min("assignee").alias("assignee"),
        F.max(F.when(F.col("assignee_role") == "operator", 1).otherwise(0)).alias("is_operator"),
        F.max("popularity").alias("popularity"),
        F.first("correctness_score", ignorenulls=True).alias("correctness_score"),
        F.first("design_score", ignorenulls=True).alias("design_score"),
    )
    scored = F.col("correctness_score").isNotNull() & F.col("design_score").isNotNull()
    label = F.when(scored, F.when(F.col("correctness_score") + F.col("design_score") == 200, 0.0).otherwise(1.0))
    part = (
        F.when(~scored, F.lit("score"))
        .when(holdout(F.col("question_uuid"), FOLDS), F.lit("holdout"))
        .otherwise(F.lit("train"))
    )
    return per_q.select(
        "*",
        label.alias("label"),
        part.alias("part"),
        F.pmod(F.xxhash64(F.concat(F.col("question_uuid"), F.lit("#fold"))), F.lit(FOLDS)).alias("fold"),
    )


def mistake_examples(regular: DataFrame) -> DataFrame:
    """Feature rows for every regular question, with label and split (train, holdout, score).

    A worker's record (share of clean reviews, mean scores) is target
    encoding, so it is computed from training rows only, and for a training
    row from the other training folds only (out-of-fold), smoothed towards the
    overall mean.  No row's label feeds its own features.
    """
    rows = _question_rows(regular)
    train = rows.filter(F.col("part") == "train")
    clean = (F.col("label") == 0.0).cast("double")
    stats = [
        F.sum(clean).alias("_k"),
        F.sum(F.col("correctness_score").cast("double")).alias("_c"),
        F.sum(F.col("design_score").cast("double")).alias("_d"),
        F.count(F.lit(1)).cast("double").alias("_n"),
    ]
    by_fold = train.groupBy("assignee", "fold").agg(*stats)
    by_worker = by_fold.groupBy("assignee").agg(*[F.sum(c).alias(f"{c}_all") for c in ("_k", "_c", "_d", "_n")])
    overall = train.agg(
        F.avg(clean).alias("_pk"), F.avg("correctness_score").alias("_pc"), F.avg("design_score").alias("_pd")
    ).first()
    pk = float(overall["_pk"] if overall["_pk"] is not None else 0.3)
    pc = float(overall["_pc"] if overall["_pc"] is not None else 80.0)
    pd_ = float(overall["_pd"] if overall["_pd"] is not None else 80.0)

    ex = rows.join(by_worker, "assignee", "left").join(by_fold, ["assignee", "fold"], "left")
    in_train = F.col("part") == "train"

    def other(col):
        total = F.coalesce(F.col(f"{col}_all"), F.lit(0.0))
        return F.when(in_train, total - F.coalesce(F.col(col), F.lit(0.0))).otherwise(total)

    n = other("_n")
    w = F.lit(PRIOR_WEIGHT)
    return ex.select(
        "question_uuid",
        "label",
        "part",
        ((other("_k") + w * F.lit(pk)) / (n + w)).alias("worker_clean_rate"),
        ((other("_c") + w * F.lit(pc)) / (n + w)).alias("worker_mean_correctness"),
        ((other("_d") + w * F.lit(pd_)) / (n + w)).alias("worker_mean_design"),
        F.log1p(n).alias("worker_reviewed_log"),
        F.col("is_operator").cast("double").alias("is_operator"),
        F.log1p(F.greatest(F.coalesce("popularity", F.lit(0)), F.lit(0)).cast("double")).alias("popularity_log"),
    )


def _mistake_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=MODEL_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.1),
        ]
    )


def fit_mistake_model(examples: DataFrame):
    return _mistake_pipeline().fit(examples.filter(F.col("part") == "train"))


def risk_scores(model, examples: DataFrame) -> DataFrame:
    return model.transform(examples).select(
        "question_uuid", "label", "part", vector_to_array("probability")[1].alias("risk")
    )


def review_mistake_model(regular: DataFrame) -> DataFrame:
    """Risk in [0, 1] for every regular question that has no correctness score yet."""
    # Written once: fitting and scoring read them several times.
    examples = materialize(mistake_examples(regular), "mistake-examples")
    model = fit_mistake_model(examples)
    unreviewed = examples.join(
        regular.filter(F.col("correctness_score").isNull()).select("question_uuid").distinct(), "question_uuid", "left_semi"
    )
    return risk_scores(model, unreviewed).select("question_uuid", "risk")


# Complaint groups --------------------------------------------------------------
def _comment() -> Column:
    return F.length(F.trim(F.col("user_input"))) > 0


def complaint_examples(feedback: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(labelled, to_predict) negative ratings with a comment."""
    neg = feedback.filter((F.col("score") == 0) & F.col("user_input").isNotNull() & _comment())
    labelled = neg.filter(F.col("comment_group").isNotNull())
    todo = neg.filter(F.col("comment_group").isNull())
    return labelled, todo


def _complaint_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="user_input", outputCol="_tokens", pattern=r"(?U)\W+", toLowercase=True),
            HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=1 << 16),
            IDF(inputCol="_tf", outputCol="features", minDocFreq=1),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=60, regParam=0.02, family="multinomial"),
        ]
    )


def complaint_row_key() -> Column:
    return F.concat_ws("\u0001", F.col("cms_question_uuid"), F.col("created_at").cast("string"), F.col("user_input"))


class ComplaintModel:
    """Label index plus text pipeline; predicts for rows with or without a group."""

    def __init__(self, labels, pipeline_model):
        self.labels = labels
        self.pipeline_model = pipeline_model

    def predict(self, rows: DataFrame) -> DataFrame:
        out = self.pipeline_model.transform(rows)
        out = IndexToString(inputCol="prediction", outputCol="predicted_group", labels=self.labels).transform(out)
        return out.withColumn("confidence", F.array_max(vector_to_array("probability")))


def fit_complaint_model(labelled: DataFrame, with_holdout: bool = True) -> ComplaintModel:
    train = labelled.filter(~holdout(complaint_row_key())) if with_holdout else labelled
    indexer = StringIndexer(inputCol="comment_group", outputCol="label").fit(train)
    model = _complaint_pipeline().fit(indexer.transform(train))
    return ComplaintModel(indexer.labels, model)


def complaint_group_classifier(feedback: DataFrame) -> DataFrame:
    """A suggested complaint group and its probability for each comment without a group."""
    labelled, todo = complaint_examples(feedback)
    model = fit_complaint_model(labelled)
    return model.predict(todo).select(
        "cms_question_uuid", "created_at", "user_input", "predicted_group", "confidence"
    )
