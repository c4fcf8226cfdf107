"""Reader for the stored monthly indexes."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline.functions.text import matches_wildcard
from tripline.sources import layouts
from tripline.sources.tables import Table


def read_index(spark: SparkSession, root: str, *patterns: str) -> DataFrame:
    """Read documents from indexes that match any of the patterns, such as ``honeypot-*``.

    Partition pruning skips the files of other indexes.
    """
    conditions = [
        matches_wildcard(F.col("index_name"), pattern) for pattern in patterns
    ]
    return (
        Table(spark, root, layouts.INDEXES)
        .read()
        .filter(reduce(or_, conditions, F.lit(False)))
    )
