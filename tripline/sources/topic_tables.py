"""Topics stored as tables, with the same schema as the ``topic_messages`` input table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripline import topics
from tripline.functions.json_fields import WRITE_OPTIONS
from tripline.sources.files import SharedPath, create_file_stream_reader
from tripline.sources.schemas import SCHEMAS
from tripline.sources.tables import Layout, PartitionPredicate, Table

TOPICS_FOLDER = "topics"

# An offset holds the load number in its high bits and the message index in this many low bits.
_ROW_BITS = 28


class TopicTable(Table):
    """A table of the messages published to one topic. Accepts the output of ``to_messages``."""

    def __init__(
        self, spark: SparkSession, root: str, topic: str, exclusive: bool = False
    ):
        layout = Layout(
            f"{TOPICS_FOLDER}/{topic}",
            SCHEMAS["topic_messages"],
            key=("msg_key",),
            time="appended_at",
            streamed=True,
        )
        super().__init__(spark, root, layout, exclusive)
        self.topic = topic

    def read(
        self, before: int | None = None, within: PartitionPredicate | None = None
    ) -> DataFrame:
        """Read the messages, keeping only the latest per key for topics in ``topics.UPSERTED``."""
        messages_df = super().read(before, within)
        needs_dedup = self.topic in topics.UPSERTED and len(self.loads()) > 1
        return latest_by_key(messages_df) if needs_dedup else messages_df

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream every message as it is published, in micro-batches of bounded size."""
        reader = create_file_stream_reader(
            self.spark, self.layout.columns, files_per_batch
        )
        return reader.parquet(f"{self.path}/load=*")

    def compact(self) -> None:
        """Do nothing: a full rewrite would reassign offsets, which tiered compaction preserves."""

    def _commit(self, staging_path: SharedPath, load_id: int, prefix: str = "") -> None:
        """Commit the load unless it is empty, as every stream would keep listing it forever."""
        if self.spark.read.schema(self.schema).parquet(str(staging_path)).isEmpty():
            staging_path.delete()
        else:
            super()._commit(staging_path, load_id, prefix)

    def _complete(self, df: DataFrame, load_id: int) -> DataFrame:
        """Assign each message a unique (partition, offset) pair. Offsets increase across loads."""
        row_id = F.monotonically_increasing_id()
        id_columns = {
            "topic": F.lit(self.topic),
            "partition_no": F.shiftright(row_id, _ROW_BITS),
            "msg_offset": row_id % 2**_ROW_BITS + (load_id << _ROW_BITS),
        }
        return df.withColumns(id_columns)


def latest_by_key(messages_df: DataFrame) -> DataFrame:
    """Return the latest message for each key, plus all messages with a null key."""
    null_key_id = F.when(
        F.col("msg_key").isNull(), F.struct("partition_no", "msg_offset")
    )
    window = Window.partitionBy("msg_key", null_key_id).orderBy(F.desc("msg_offset"))
    return (
        messages_df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def parse_published_records(messages_df: DataFrame, schema: str) -> DataFrame:
    """Parse messages published by this library into ``message_key`` and the ``schema`` fields."""
    record = F.from_json(F.col("msg_value").cast("string"), schema, WRITE_OPTIONS)
    return messages_df.select(
        F.col("msg_key").cast("string").alias("message_key"), F.inline(F.array(record))
    )
