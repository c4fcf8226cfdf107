"""Jobs that train, evaluate and save models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.operators import learning
from tripline.plans.defaults import TRAINING_END
from tripline.session import materialize, resolve_output_root
from tripline.sources import layouts
from tripline.sources.inputs import read_table
from tripline.sources.models import ModelStore
from tripline.sources.tables import Table

THREAT_MODEL = "threat"
RISK_MODEL = "risk"
BEHAVIOUR_MODEL = "source_behaviour"


def train_threat_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train a threat classifier on analyst verdicts and evaluate it on later events.

    Saves the model and its evaluation metrics, and returns the test set scores.
    """
    root = resolve_output_root(spark, output_dir)
    labelled = learning.labelled_events(read_table(spark, data_dir, "raw_events"))
    is_training = F.col("ingested_at") < training_end
    model = learning.fit_threat_model(labelled.filter(is_training))
    version = ModelStore(spark, root, THREAT_MODEL).save(model)

    scored = learning.score_threats(labelled.filter(~is_training), model)
    test_scores = materialize(
        scored.select("event_id", "verdict", "threat_probability")
    )
    metrics = learning.threat_quality(test_scores, labelled.filter(is_training))
    Table(spark, root, layouts.THREAT_MODEL_QUALITY).append(
        metrics.withColumn("version", F.lit(version))
    )
    return test_scores


def train_risk_score_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train a regression model on sender-provided risk scores to impute missing ones.

    Saves the model and its test error. Returns predictions for all events outside the training set.
    """
    root = resolve_output_root(spark, output_dir)
    events = learning.prepare_model_inputs(read_table(spark, data_dir, "raw_events"))
    is_training = F.col("risk_score").isNotNull() & (
        F.col("ingested_at") < training_end
    )
    model = learning.fit_risk_model(events.filter(is_training))
    version = ModelStore(spark, root, RISK_MODEL).save(model)

    role = (
        F.when(F.col("risk_score").isNull(), "missing").otherwise("test").alias("role")
    )
    scored = learning.predict_risk(events.filter(~is_training), model)
    predictions = materialize(
        scored.select("event_id", role, "risk_score", "predicted_risk")
    )
    metrics = learning.risk_quality(predictions, events.filter(is_training))
    Table(spark, root, layouts.RISK_MODEL_QUALITY).append(
        metrics.withColumn("version", F.lit(version))
    )
    return predictions


def cluster_source_behaviour(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_clusters: int = 5,
) -> DataFrame:
    """Cluster sources by behaviour, and save the feature scaling and cluster centres."""
    features = materialize(
        learning.source_behaviour(read_table(spark, data_dir, "raw_events"))
    )
    model = learning.fit_behaviour_clusters(features, num_clusters)
    ModelStore(spark, resolve_output_root(spark, output_dir), BEHAVIOUR_MODEL).save(
        model
    )
    return model.transform(features).select(*features.columns, "cluster_no")
