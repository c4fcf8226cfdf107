"""Streaming job that scores events with the saved threat model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripline import topics
from tripline.functions.json_fields import to_json
from tripline.functions.severity import threat_level
from tripline.operators import learning
from tripline.operators.messages import to_messages
from tripline.plans.defaults import TRAINING_END
from tripline.plans.learning import THREAT_MODEL
from tripline.sources.inputs import read_table
from tripline.sources.models import ModelStore
from tripline.sources.topic_tables import parse_published_records
from tripline.streaming.job import CATCH_UP, StreamJob, StreamOptions

# Schema of a published prediction.
PREDICTION_SCHEMA = """event_id bigint, rule_level string, threat_probability double,
    predicted_threat boolean"""


def threat_scoring_stream(
    spark: SparkSession,
    data_dir: str,
    options: StreamOptions = CATCH_UP,
    model_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Score incoming events with the saved threat model and publish each prediction once.

    ``model_dir`` is the output directory of ``train_threat_model``. If omitted, the first run
    trains a model on events ingested before ``training_end`` and saves it to the job's output
    directory before streaming starts. Subsequent runs reuse that model.
    """
    job = StreamJob(spark, data_dir, options)
    model_store = ModelStore(spark, model_dir or job.root, THREAT_MODEL)
    if model_dir is None and not model_store.versions():
        labelled = learning.labelled_events(read_table(spark, data_dir, "raw_events"))
        model_store.save(
            learning.fit_threat_model(
                labelled.filter(F.col("ingested_at") < training_end)
            )
        )
    topic = job.topic(topics.PREDICTIONS)

    scored = learning.score_threats(job.source("raw_events"), model_store.load())
    messages = to_messages(
        scored.withColumn("rule_level", threat_level(F.col("severity"))),
        to_json(*StructType.fromDDL(PREDICTION_SCHEMA).names),
        "ingested_at",
        key=F.col("event_id").cast("string"),
    )
    job.add_stage("threat_scoring", messages, topic.append_new)
    job.run()
    return parse_published_records(topic.read(), PREDICTION_SCHEMA).drop("message_key")
