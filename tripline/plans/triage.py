"""Jobs that triage stored events and messages and maintain the response action ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripline import topics
from tripline.operators import model_triage, triage
from tripline.operators.joins import deduplicate_by_keys
from tripline.operators.messages import MESSAGE_ID, repartition_messages
from tripline.operators.rejects import accepted, split_rejects
from tripline.session import resolve_output_root, scratch_table
from tripline.sources import layouts
from tripline.sources.inputs import read_table
from tripline.sources.tables import KeyedTable, Table


def backfill_triage_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Triage stored events as of their ingestion time and write monthly training records.

    A rerun overwrites the months it covers.
    """
    raw_events = read_table(spark, data_dir, "raw_events")
    events = raw_events.distinct().withColumns(
        {
            "event": F.struct(*raw_events.columns),
            "attack_category": F.coalesce("event_type", F.lit(triage.UNKNOWN_CATEGORY)),
        }
    )
    triaged = triage.triage(
        events, identity=F.col("event_id"), now=F.col("ingested_at")
    )
    training_table = Table(
        spark, resolve_output_root(spark, output_dir), layouts.EVENT_TRAINING
    )
    training_table.replace(triage.build_training_records(triaged))
    return triage.flatten_verdict(training_table.read()).select(
        "event.event_id",
        "index_name",
        F.col("ts").alias("recorded_at"),
        "threat_level",
        "confidence",
        "attack_category",
        "priority",
        "description",
    )


def upsert_response_action_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert recommendations from published analyses to actions and upsert them into the ledger.

    Actions are completed immediately if their analysis requests an automatic response.
    """
    root = resolve_output_root(spark, output_dir)
    ledger = KeyedTable(spark, root, layouts.ACTION_LEDGER)
    messages = repartition_messages(
        read_table(spark, data_dir, "topic_messages"), topics.RESPONSES
    )
    with split_rejects(triage.read_analyses(messages), "msg_value") as (
        analyses,
        rejects,
    ):
        ledger.upsert(triage.build_ledger_entries(analyses))
        Table(spark, root, layouts.REJECTED_MESSAGES).append_new(rejects)
    return ledger.read()


def triage_with_language_model(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Triage each correlated or enriched event with a language model, using the event's context.

    ``model`` is a function reference, ``package.module:name``; see ``apply_model_verdicts``. Triage
    falls back to the rules if the model fails or gives no valid response. No model is bundled, so
    by default every event falls back with reason ``no_model``. The output includes each prompt.
    """
    messages = read_table(spark, data_dir, "topic_messages")
    triage_messages = messages.filter(F.col("topic").isin(*triage.TRIAGED_TOPICS))
    events = accepted(
        triage.read_triage_events(deduplicate_by_keys(triage_messages, MESSAGE_ID))
    )
    with_prompts = model_triage.run_inference(
        scratch_table(events.drop("msg_key", "msg_value"))
    )
    if model:
        verdicts = model_triage.apply_answers(
            model_triage.apply_model_verdicts(with_prompts, model)
        )
    else:
        rule_verdicts = model_triage.apply_answers(
            with_prompts.withColumn("answer", F.lit(""))
        )
        verdicts = rule_verdicts.withColumn("fallback_reason", F.lit("no_model"))
    output_cols = (
        "threat_level",
        "confidence",
        "rule_level",
        "analysed_by",
        "fallback_reason",
        "prompt",
    )
    return verdicts.select(*MESSAGE_ID, *output_cols)
