"""Models trained on stored events: threat classification, risk regression and source clustering.

The event models use feature hashing, so nulls and unseen values need no vocabulary.
Each is a pipeline that takes raw events and includes its own feature preparation.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel, Predictor
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (
    FeatureHasher,
    SQLTransformer,
    StandardScaler,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.severity import is_severe
from tripline.operators.events import deduplicate_events
from tripline.session import materialize

THREAT_CUTOFF = 0.5
MAX_RISK = 100.0

_NUM_HASHED_FEATURES = 2**13
_REG_PARAM = 0.003

_EVENT_FEATURES = {
    "f_feed": "coalesce(source_type, '?')",
    "f_type": "coalesce(event_type, '?')",
    "f_severity": "coalesce(lower(severity), '?')",
    "f_time_of_day": "coalesce(string(hour(event_time) div 3), '?')",
    "f_private_source": "source_ip RLIKE '^(10|192[.]168|172[.](1[6-9]|2[0-9]|3[01]))[.]'",
}
_THREAT_FEATURES = {
    **_EVENT_FEATURES,
    "f_risk": f"round(least(greatest(risk_score, 0), {MAX_RISK}) / 5)",
    "f_unscored": "risk_score IS NULL",
}


def prepare_model_inputs(raw_events: DataFrame) -> DataFrame:
    """Deduplicate events and select the columns used to train and evaluate the event models."""
    input_cols = (
        "event_time",
        "source_type",
        "event_type",
        "severity",
        "source_ip",
        "risk_score",
    )
    return deduplicate_events(raw_events, *input_cols, "ingested_at", "verdict")


def labelled_events(raw_events: DataFrame) -> DataFrame:
    """Apply ``prepare_model_inputs`` to events an analyst labelled a threat (1) or benign (0)."""
    return prepare_model_inputs(raw_events.filter(F.col("verdict").isin(0, 1)))


def fit_threat_model(labelled: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts the analyst's ``verdict``."""
    estimator = LogisticRegression(family="binomial", regParam=_REG_PARAM, tol=1e-5)
    return _fit(
        labelled, _THREAT_FEATURES, estimator, "verdict", kept_apart=["verdict"]
    )


def fit_risk_model(scored: DataFrame) -> PipelineModel:
    """Fit a linear regression that predicts the producer-supplied ``risk_score``."""
    estimator = LinearRegression(solver="l-bfgs", regParam=_REG_PARAM, tol=1e-5)
    return _fit(scored, _EVENT_FEATURES, estimator, "risk_score")


def _fit(
    events: DataFrame,
    features: Mapping[str, str],
    estimator: Predictor,
    label_col: str,
    kept_apart: Sequence[str] = (),
) -> PipelineModel:
    """Fit on one row per feature combination, using its mean label and its count as the weight.

    Pre-aggregating is lossless for these models, and only the aggregation has to scan all events.
    ``kept_apart`` lists additional grouping columns.
    """
    feature_sql = ", ".join(
        f"{expression} AS {name}" for name, expression in features.items()
    )
    featurizer = SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__")
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    groups = materialize(
        featurizer.transform(events)
        .groupBy(*features, *kept_apart)
        .agg(F.avg(label_col).alias("label"), F.count("*").alias("weight"))
    )
    if groups.isEmpty():
        raise ValueError(f"There are no events with a {label_col} to learn from")
    model = estimator.setWeightCol("weight").fit(hasher.transform(groups))
    return PipelineModel([featurizer, hasher, model])


def score_threats(events: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``threat_probability`` and ``predicted_threat`` to a batch or a stream of events."""
    probability = vector_to_array(F.col("probability"))[1].alias("threat_probability")
    scored = model.transform(events).select(*events.columns, probability)
    return scored.withColumn(
        "predicted_threat", F.col("threat_probability") >= THREAT_CUTOFF
    )


def predict_risk(events: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``predicted_risk``, clamped to ``[0, MAX_RISK]``."""
    clamped = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(MAX_RISK))
    return model.transform(events).select(
        *events.columns, clamped.alias("predicted_risk")
    )


def _mean_squared_error(label_col: str, prediction_col: str) -> Column:
    return F.avg(F.pow(F.col(label_col) - F.col(prediction_col), 2))


def threat_quality(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC and MSE of ``score_threats`` and a baseline MSE.

    The baseline always predicts the positive rate of the training set.
    """
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="threat_probability", labelCol="verdict"
    )
    auc = None if predictions.isEmpty() else evaluator.evaluate(predictions)
    with_baseline = predictions.withColumn(
        "guess", training.agg(F.avg("verdict")).scalar()
    )
    return with_baseline.agg(
        F.count("*").alias("test_events"),
        F.lit(auc).cast("double").alias("area_under_roc"),
        _mean_squared_error("verdict", "threat_probability").alias(
            "mean_squared_error"
        ),
        _mean_squared_error("verdict", "guess").alias("baseline_squared_error"),
    )


def risk_quality(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Return one row with the RMSE of ``predict_risk`` and of a training-mean baseline."""
    with_baseline = predictions.withColumn(
        "guess", training.agg(F.avg("risk_score")).scalar()
    )
    return with_baseline.agg(
        F.count("risk_score").alias("test_events"),
        F.sqrt(_mean_squared_error("risk_score", "predicted_risk")).alias("rmse"),
        F.sqrt(_mean_squared_error("risk_score", "guess")).alias("baseline_rmse"),
    )


def source_behaviour(raw_events: DataFrame) -> DataFrame:
    """Compute per-source event and target counts, and honeypot, firewall and severe shares."""
    share_conditions = {
        "honeypot_share": F.col("source_type").eqNullSafe("honeypot"),
        "firewall_share": F.col("source_type").eqNullSafe("firewall"),
        "severe_share": is_severe(F.col("severity")),
    }
    events = deduplicate_events(
        raw_events.filter(F.col("source_ip").isNotNull()),
        "source_ip",
        "destination_ip",
        *[condition.alias(name) for name, condition in share_conditions.items()],
    )
    return events.groupBy("source_ip").agg(
        F.count("*").alias("event_count"),
        F.count_distinct("destination_ip").alias("targets"),
        *[(F.count_if(name) / F.count("*")).alias(name) for name in share_conditions],
    )


def fit_behaviour_clusters(behaviour: DataFrame, max_clusters: int) -> PipelineModel:
    """Fit k-means on standardised ``source_behaviour`` features; the model adds ``cluster_no``.

    Spark needs at least two centroids and fits no more than there are distinct vectors. If all
    sources are identical, they scale to zero, so a dummy vector adds a second, empty cluster.
    Empty input is treated as a single source with no activity.
    """
    spark = behaviour.sparkSession
    if behaviour.isEmpty():
        zeros = [F.lit(0).cast(dtype).alias(name) for name, dtype in behaviour.dtypes]
        behaviour = spark.range(1).select(zeros)
    log_sql = "SELECT *, ln(1 + event_count) AS volume, ln(1 + targets) AS breadth FROM __THIS__"
    feature_cols = [
        "volume",
        "breadth",
        "honeypot_share",
        "firewall_share",
        "severe_share",
    ]
    stages = [
        SQLTransformer(statement=log_sql),
        VectorAssembler(inputCols=feature_cols, outputCol="measures"),
        StandardScaler(inputCol="measures", outputCol="features", withMean=True),
    ]
    preprocessor = Pipeline(stages=stages).fit(behaviour)
    vectors = preprocessor.transform(behaviour).select("features")
    if not preprocessor.stages[-1].std.toArray().any():
        dummy_vector = array_to_vector(F.array_repeat(F.lit(1.0), len(feature_cols)))
        vectors = vectors.union(spark.range(1).select(dummy_vector))
    num_clusters = vectors.distinct().limit(max_clusters).count()
    k_means = KMeans(
        k=num_clusters, seed=1, maxIter=100, tol=1e-3, predictionCol="cluster_no"
    )
    return PipelineModel([*preprocessor.stages, k_means.fit(vectors)])
