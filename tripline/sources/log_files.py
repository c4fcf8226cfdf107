"""Read folders of rotated log files."""

from pyspark.sql import DataFrame, SparkSession

from tripline.session import configure
from tripline.sources.files import SharedPath, create_file_stream_reader
from tripline.sources.schemas import empty_table

# Matches auth.log, auth.log.1, auth.log.2.gz, cowrie.json.2025-01-05 and the like.
LOG_FILE_PATTERN = "*.{log,json,txt}*"


def read_log_lines(
    spark: SparkSession,
    log_dir: str,
    pattern: str = LOG_FILE_PATTERN,
    streaming: bool = False,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read one row per line from the matching files in ``<log_dir>/feed=<feed>/log_date=<day>/``.

    Compression is detected from the file extension. A stream reads each file once, so a file
    must be complete when it appears. A leading byte-order mark (BOM) is stripped.
    """
    schema = "value string, feed string, log_date date"
    configure(spark)
    if streaming or SharedPath(spark, log_dir).find("feed=*"):
        reader = (
            create_file_stream_reader(spark, schema, files_per_batch)
            if streaming
            else spark.read
        )
        lines_df = reader.schema(schema).text(
            log_dir, lineSep="\n", pathGlobFilter=pattern
        )
    else:
        lines_df = empty_table(spark, schema)
    return lines_df.selectExpr(
        "value AS line_text", "coalesce(feed, '') AS feed", "log_date"
    )
