"""Streaming adapters between Kafka and the jobs' input and output tables.

Requires Spark's Kafka connector on the classpath.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripline.sources.topic_tables import TopicTable

# Maps topic table columns to Kafka connector columns.
_CONNECTOR_COLUMNS = {
    "msg_offset": "offset",
    "topic": "topic",
    "partition_no": "partition",
    "appended_at": "timestamp",
    "msg_key": "key",
    "msg_value": "value",
}


def from_connector(records: DataFrame) -> DataFrame:
    """Convert Kafka connector records to ``topic_messages`` rows."""
    return records.select(*_CONNECTOR_COLUMNS.values()).toDF(*_CONNECTOR_COLUMNS)


def to_connector(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka connector records. Kafka assigns new partitions and offsets."""
    return messages.withColumnsRenamed(_CONNECTOR_COLUMNS).select(
        "topic", "key", "value"
    )


def capture_topics(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: Sequence[str],
    data_dir: str,
    checkpoint_dir: str,
    starting_offsets: str = "latest",
) -> StreamingQuery:
    """Start streaming Kafka topics into the ``topic_messages`` input table."""
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(topics),
        "startingOffsets": starting_offsets,
    }
    messages = from_connector(spark.readStream.load(format="kafka", **options))
    return messages.writeStream.start(
        f"{data_dir}/topic_messages.parquet",
        "parquet",
        checkpointLocation=checkpoint_dir,
    )


def forward_topic(
    table: TopicTable, bootstrap_servers: str, checkpoint_dir: str
) -> StreamingQuery:
    """Start streaming a job's topic table to Kafka with at-least-once delivery."""
    writer = to_connector(table.stream()).writeStream.option(
        "kafka.bootstrap.servers", bootstrap_servers
    )
    return writer.start(format="kafka", checkpointLocation=checkpoint_dir)
