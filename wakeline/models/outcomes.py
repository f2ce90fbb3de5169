"""Predicting workflow failure and run time from features available at creation.

Both models are linear over hashed features, so model size is independent of category cardinality.
Workflows with identical features are first aggregated into weighted rows, so the history is scanned
once and the optimizer iterates over a much smaller table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import payload
from wakeline.functions.status import ERROR, SUCCESS, has_status, run_time_ms
from wakeline.functions.times import timestamp_lit
from wakeline.operators import oversized
from wakeline.plans.running import with_running_aggregates
from wakeline.plans.scratch import materialize
from wakeline.sources.history import Workspace

# Input fields that indicate workload size; the first one present is used.
SIZE_FIELDS = ("~:size", "~:n")

_FEATURE_COLUMNS = (
    "kind",
    "queue",
    "version",
    "kind_and_version",
    "kind_and_size",
    "kind_and_setting",
    "log_size",
)
_NUM_HASH_FEATURES = 2**14
_PRIOR_WEIGHT = 0.5


def _with_features(workflows: DataFrame) -> DataFrame:
    """Add the columns in ``_FEATURE_COLUMNS``. All are non-null, and none leaks the workflow's outcome."""

    def to_category(*parts: Column | str) -> Column:
        return F.concat_ws("/", *parts)

    sizes = (
        payload.as_integer(oversized.pick("input", oversized.SOLE_ARGUMENT, name))
        for name in SIZE_FIELDS
    )
    log_size = F.round(F.log2(F.greatest(F.coalesce(*sizes), F.lit(0)) + 1.0) * 4) / 4
    kind = to_category("class_name", "workflow_name")
    null_flags = (
        F.isnull(name).cast("string") for name in ("parent_workflow_id", "timeout_ms")
    )
    return workflows.withColumn("log_size", log_size).withColumns(
        {
            "kind": kind,
            "queue": to_category("queue_name"),
            "version": to_category("app_version"),
            "kind_and_version": to_category(kind, "app_version"),
            "kind_and_size": to_category(kind, F.floor("log_size").cast("string")),
            "kind_and_setting": to_category(kind, *null_flags),
        }
    )


def _filter_finished_before(workflows: DataFrame, cutoff: datetime) -> DataFrame:
    return workflows.filter(
        (F.col("created_at") < timestamp_lit(cutoff))
        & (F.col("updated_at") < timestamp_lit(cutoff))
    )


def _train(examples: DataFrame, estimator: Estimator, path: str) -> None:
    """Fit ``estimator`` on the feature, ``label`` and ``weight`` columns, and save the model.

    Two low-weight pseudo-observations without features, labelled 0 and 1, keep the fit defined on any input.
    The L2 penalty corresponds to a standard normal prior on each coefficient, so it weakens with more data.
    """
    spark = examples.sparkSession
    prior = spark.range(0, 2, 1, 1).select(
        F.col("id").cast("double").alias("label"),
        F.lit(_PRIOR_WEIGHT).alias("weight"),
        F.lit(0.0).alias("log_size"),
    )
    examples = materialize(
        examples.unionByName(prior, allowMissingColumns=True).orderBy(
            *_FEATURE_COLUMNS, "label"
        )
    )
    estimator.setParams(
        weightCol="weight",
        standardization=False,
        regParam=1 / examples.agg(F.sum("weight")).first()[0],
    )
    hasher = FeatureHasher(
        inputCols=list(_FEATURE_COLUMNS),
        outputCol="features",
        numFeatures=_NUM_HASH_FEATURES,
    )
    Pipeline(stages=[hasher, estimator]).fit(examples).save(path)


def train_failure_model(workflows: DataFrame, cutoff: datetime, path: str) -> None:
    """Train and save a classifier on workflows that ended in SUCCESS or ERROR before ``cutoff``."""
    finished = _with_features(
        _filter_finished_before(workflows, cutoff).filter(has_status(SUCCESS, ERROR))
    )
    label = has_status(ERROR).cast("double").alias("label")
    examples = finished.groupBy(*_FEATURE_COLUMNS, label).agg(
        F.count("*").alias("weight")
    )
    _train(examples, LogisticRegression(maxIter=60, tol=1e-5), path)


def train_run_time_model(workflows: DataFrame, cutoff: datetime, path: str) -> None:
    """Train and save a regression of log run time on workflows that succeeded before ``cutoff``."""
    finished = _with_features(
        _filter_finished_before(workflows, cutoff).filter(run_time_ms().isNotNull())
    )
    examples = finished.groupBy(*_FEATURE_COLUMNS).agg(
        F.round(F.avg(F.log1p(run_time_ms())), 6).alias("label"),
        F.count("*").alias("weight"),
    )
    _train(examples, LinearRegression(maxIter=60, tol=1e-5), path)


def score_failure(workflows: DataFrame, model_path: str) -> DataFrame:
    """Add ``error_probability`` from a saved model."""
    scored = PipelineModel.load(model_path).transform(_with_features(workflows))
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(
        *workflows.columns, F.round(probability, 6).alias("error_probability")
    )


def score_run_time(workflows: DataFrame, model_path: str) -> DataFrame:
    """Add ``predicted_ms`` from a saved model."""
    scored = PipelineModel.load(model_path).transform(_with_features(workflows))
    max_log_ms = F.log(F.lit(2.0**63))
    predicted_ms = F.expm1(F.least(F.greatest("prediction", F.lit(0.0)), max_log_ms))
    return scored.select(
        *workflows.columns, F.round(predicted_ms, 1).alias("predicted_ms")
    )


def evaluate_failure_model(scored: DataFrame) -> DataFrame:
    """Return one row with the error and success counts and the exact area under the ROC curve."""
    counts_by_score = scored.groupBy(
        F.round(F.col("error_probability") * 1e6).cast("long").alias("score")
    ).agg(
        F.count_if(has_status(ERROR)).alias("errors"),
        F.count_if(has_status(SUCCESS)).alias("successes"),
    )
    mann_whitney_u = F.sum(
        F.col("errors") * (F.col("at_or_below") - F.col("successes") / 2)
    )
    return with_running_aggregates(
        counts_by_score, [], "score", {"at_or_below": (F.sum, "successes")}
    ).agg(
        F.sum("errors").alias("errors"),
        F.sum("successes").alias("successes"),
        F.try_divide(
            F.try_divide(mann_whitney_u, F.sum("errors")), F.sum("successes")
        ).alias("area_under_roc"),
    )


def evaluate_run_time_model(scored: DataFrame) -> DataFrame:
    """Return one row with the number of scored workflows that have a run time and their mean absolute log error."""
    loss = F.abs(F.log1p("predicted_ms") - F.log1p(run_time_ms()))
    return scored.agg(F.count(loss).alias("runs"), F.avg(loss).alias("mean_log_error"))


def _filter_created_since(workflows: DataFrame, cutoff: datetime) -> DataFrame:
    return workflows.filter(F.col("created_at") >= timestamp_lit(cutoff))


def predict_failure(workspace: Workspace, cutoff: datetime) -> DataFrame:
    """Train on the history before ``cutoff``, score the later workflows, and record evaluation metrics."""
    workflows = workspace.source.workflows
    path = workspace.new_path("models/failure")
    train_failure_model(workflows, cutoff, path)
    scored = score_failure(_filter_created_since(workflows, cutoff), path)
    scored = workspace.table("failure_scores").replace(
        scored.select("workflow_id", "error_probability", "status")
    )
    workspace.table("failure_model_quality").append(
        evaluate_failure_model(scored).withColumn("model", F.lit(path))
    )
    return scored.select("workflow_id", "error_probability")


def predict_run_time(workspace: Workspace, cutoff: datetime) -> DataFrame:
    """Train on the history before ``cutoff``, score the later workflows, and record the model's loss."""
    workflows = workspace.source.workflows
    path = workspace.new_path("models/run_time")
    train_run_time_model(workflows, cutoff, path)
    scored = score_run_time(_filter_created_since(workflows, cutoff), path)
    scored = workspace.table("run_time_scores").replace(
        scored.select(
            "workflow_id", "predicted_ms", "status", "started_at_epoch_ms", "updated_at"
        )
    )
    workspace.table("run_time_model_quality").append(
        evaluate_run_time_model(scored).withColumn("model", F.lit(path))
    )
    return scored.select("workflow_id", "predicted_ms")
