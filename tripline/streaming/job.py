"""Run the stages of a Structured Streaming job.

Telemetry arrives days late, so any watermark would drop some of it. The stages therefore keep
their state in tables rather than in executor memory. Each micro-batch reads only the stored rows
near its own and replaces the affected results. Every write has a load ID derived from its batch
ID, which makes replaying a batch after a failure idempotent.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripline.session import resolve_output_root
from tripline.sources.files import SharedPath
from tripline.sources.inputs import stream_table
from tripline.sources.tables import STREAM_STRIDE, KeyedTable, Layout, Table
from tripline.sources.topic_tables import TopicTable

# Writes one micro-batch under the given load ID.
BatchWriter = Callable[[DataFrame, int], object]

_POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamOptions:
    """Output, checkpoint, trigger and compaction settings for a streaming job.

    Attributes:
        output_dir: Output directory, exclusive to one job. Defaults to a new subdirectory of the
            shared directory.
        checkpoint_dir: Checkpoint location to resume from. Defaults to a subdirectory of the
            output directory.
        interval: Trigger interval, such as ``"5 seconds"``. If set, the job runs until stopped;
            otherwise it processes the available data and returns.
        files_per_batch: Maximum number of input files per micro-batch.
        compact: Compact each of the job's tables into a single load after catching up, except
            for tables that other jobs may stream from.
        unfollowed: Declares that the job has no downstream streaming consumers, so its topics
            and event table need not retain their original loads alongside the compacted ones.
    """

    output_dir: str | None = None
    checkpoint_dir: str | None = None
    interval: str | None = None
    files_per_batch: int | None = None
    compact: bool = False
    unfollowed: bool = False


CATCH_UP = StreamOptions()


class StreamJob:
    """A multi-stage streaming job, where each stage is a stream and its micro-batch writers.

    ``is_live`` tells the stages whether the job has cleared its initial backlog and is now
    running on its trigger interval.
    """

    def __init__(self, spark: SparkSession, data_dir: str, options: StreamOptions):
        self.spark = spark
        self.root = resolve_output_root(spark, options.output_dir)
        self.is_live = False
        self._data_dir = data_dir
        self._options = options
        self._checkpoints = SharedPath(
            spark, options.checkpoint_dir or f"{self.root}/_checkpoints"
        )
        self._writers = SharedPath(spark, f"{self.root}/_writers")
        self._stages: dict[str, tuple[DataFrame, list[BatchWriter]]] = {}
        self._tables: list[Table] = []

    def source(self, table_name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return stream_table(
            self.spark, self._data_dir, table_name, self._options.files_per_batch
        )

    def table(self, layout: Layout) -> Table:
        """Register and return an append-only table."""
        return self._adopt(Table(self.spark, self.root, layout, exclusive=True))

    def keyed_table(self, layout: Layout) -> KeyedTable:
        """Register and return a table with one current row per key."""
        return self._adopt(KeyedTable(self.spark, self.root, layout, exclusive=True))

    def topic(self, name: str) -> TopicTable:
        """Register and return a topic that the job publishes to."""
        return self._adopt(TopicTable(self.spark, self.root, name, exclusive=True))

    def add_stage(
        self, name: str, stream_df: DataFrame, write_batch: BatchWriter
    ) -> None:
        """Add a stage. Its upstream stages must be added first."""
        self._stages[name] = (stream_df, [write_batch])

    def follow(self, table: Table, write_batch: BatchWriter) -> None:
        """Chain a downstream writer onto the most recently added stage.

        The writer receives the rows that the stage writes to ``table``, in the same micro-batch.
        """
        _, writers = list(self._stages.values())[-1]
        writers.append(
            lambda _, load_id: write_batch(table.read_load(load_id), load_id)
        )

    def run(self, on_caught_up: Callable[[], object] | None = None) -> None:
        """Process the backlog one stage at a time.

        If a trigger interval is set, then run all stages concurrently until one terminates.
        """
        self._check_output_is_ours()
        for name in self._stages:
            self._run_together([name], availableNow=True)
        if on_caught_up:
            on_caught_up()
        if self._options.compact:
            # Compaction is only safe now that no batch can be replayed from the individual loads.
            for table in self._tables:
                if not table.layout.streamed:
                    table.compact()
                    table.purge()
        if self._options.interval:
            self.is_live = True
            self._run_together(self._stages, processingTime=self._options.interval)

    def _adopt[Kind: Table](self, table: Kind) -> Kind:
        if self._options.unfollowed:
            table.layout = replace(table.layout, streamed=False)
        self._tables.append(table)
        return table

    def _run_together(self, stage_names: Iterable[str], **trigger: str | bool) -> None:
        active_queries: list[StreamingQuery] = []
        try:
            for name in stage_names:
                active_queries.append(self._writer(name).trigger(**trigger).start())
            while not any(
                query.awaitTermination(_POLL_SECONDS) for query in active_queries
            ):
                continue
        finally:
            for query in active_queries:
                query.stop()

    def _writer(self, stage_name: str) -> DataStreamWriter:
        stream_df, writers = self._stages[stage_name]

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            (self._writers / stage_name).make_folder()
            for write_batch in writers:
                write_batch(batch_df, (batch_id + 1) * STREAM_STRIDE)

        writer = stream_df.writeStream.foreachBatch(process_batch)
        return writer.option("checkpointLocation", str(self._checkpoints / stage_name))

    def _check_output_is_ours(self) -> None:
        """Raise if existing output comes from an unknown stage or one without a checkpoint.

        Batch IDs would otherwise restart at 0, and new batches would be skipped as already written.
        """
        for name in self._writers.find("*"):
            if name not in self._stages or not (self._checkpoints / name).exists():
                raise ValueError(
                    f"{self.root} holds the output of stage '{name}', which this job cannot resume "
                    f"from {self._checkpoints}. Use its checkpoint folder or a new output folder."
                )
