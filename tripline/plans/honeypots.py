"""Jobs that analyze attacker activity in the shell honeypots."""

from pyspark.sql import DataFrame, SparkSession

from tripline.operators import honeypot
from tripline.operators.commands import group_command_families
from tripline.operators.similarity import find_similar_sources
from tripline.sources.inputs import read_table


def build_honeypot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct sessions from raw log lines: login attempts, successful logins and commands."""
    return honeypot.rebuild_sessions(read_table(spark, data_dir, "log_lines"))


def report_top_credentials(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the most frequently attempted username/password pairs per day."""
    attempts = honeypot.extract_login_attempts(read_table(spark, data_dir, "log_lines"))
    return honeypot.rank_credentials(attempts, top_n)


def find_similar_attackers_approx(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = 0.6,
    min_credentials: int = 5,
) -> DataFrame:
    """Find pairs of sources with similar credential sets, which suggests they use the same tool.

    Reported metrics are exact, but about 1% of pairs right at the threshold are missed.
    """
    attempts = honeypot.extract_login_attempts(read_table(spark, data_dir, "log_lines"))
    return find_similar_sources(attempts, min_similarity, min_credentials)


def discover_command_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group shell commands into families, with templates like ``wget <url> -O <path>``."""
    return group_command_families(
        honeypot.extract_commands(read_table(spark, data_dir, "log_lines"))
    )
