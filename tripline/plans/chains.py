"""Jobs that build attack chains and mine them for common patterns."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tripline.operators import chains
from tripline.operators.chains import CHAIN_GAP
from tripline.session import cached, resolve_output_root
from tripline.sources import layouts
from tripline.sources.inputs import read_table
from tripline.sources.tables import Table


def attack_chains(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    gap: timedelta = CHAIN_GAP,
) -> DataFrame:
    """Group each source's events into attack chains and overwrite the output table."""
    raw_events = read_table(spark, data_dir, "raw_events")
    techniques = read_table(spark, data_dir, "technique_map")
    table = Table(spark, resolve_output_root(spark, output_dir), layouts.ATTACK_CHAINS)
    with cached(chains.build_chains(raw_events, techniques, gap)) as chains_df:
        table.replace(chains_df)
    return table.read()


def chain_step_transitions(
    spark: SparkSession, data_dir: str, gap: timedelta = CHAIN_GAP
) -> DataFrame:
    """Compute transition probabilities and delays between consecutive attack chain steps."""
    return chains.compute_step_transitions(
        read_table(spark, data_dir, "raw_events"), gap
    )


def frequent_attack_patterns(
    spark: SparkSession,
    data_dir: str,
    gap: timedelta = CHAIN_GAP,
    min_support: float = 0.02,
    min_chains: int = 2,
) -> DataFrame:
    """Mine frequent sequential patterns of steps across attack chains."""
    sequences = chains.build_attack_sequences(
        read_table(spark, data_dir, "raw_events"), gap
    )
    return chains.mine_frequent_patterns(sequences, min_support, min_chains)
