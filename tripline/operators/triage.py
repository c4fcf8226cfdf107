"""Rule-based triage: derive each event's analysis, actions, alert and training record.

Every step is a row-level transformation, so the same functions work in batch and streaming jobs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline import topics
from tripline.functions.json_fields import (
    as_boolean,
    as_list,
    as_text,
    get_field,
    to_json,
)
from tripline.functions.severity import severity_name, severity_rank, threat_level
from tripline.functions.text import format_nullable, trim_whitespace
from tripline.functions.times import month_of
from tripline.operators.enrichment import builtin_reputation
from tripline.operators.messages import field, message_identity, parse_messages
from tripline.operators.parsing import Fields

TRIAGED_TOPICS = (topics.BURSTS, topics.ENRICHED)

# Confidence scores for the low threat level and for all other levels.
LOW_CONFIDENCE = 0.4
RAISED_CONFIDENCE = 0.6

UNKNOWN_CATEGORY = "unknown"
TRAINING_INDEX_PREFIX = "ml-training-"

_RECOMMENDATION_FIELDS = ("action", "priority", "description", "automated")


def read_triage_events(messages: DataFrame, rate_bursts: bool = False) -> DataFrame:
    """Parse messages from the triaged topics into the columns that ``triage`` requires.

    A burst notification has no severity field, so it is classified as low. With ``rate_bursts``
    it is classified by its listed severity levels and attack types instead.
    """
    fields = Fields(
        texts=("severity", "source_ip", "severity_levels", "attack_types"),
        variants=["event_type"],
    )
    event_type = as_text(field("event_type"))
    category = F.when(field("event_type").isNull(), UNKNOWN_CATEGORY).otherwise(
        event_type
    )
    events = parse_messages(messages, TRIAGED_TOPICS, fields).select(
        *messages.columns,
        "reject_reason",
        trim_whitespace(F.col("text")).alias("event"),
        *map(field, fields.texts),
        event_type.alias("event_type"),
        category.alias("attack_category"),
    )
    if not rate_bursts:
        return events
    is_burst = F.col("topic") == topics.BURSTS
    return events.withColumns(
        {
            name: F.when(is_burst, value).otherwise(F.col(name))
            for name, value in burst_as_event().items()
        }
    )


def burst_as_event() -> dict[str, Column]:
    """Map a burst to ``triage`` input columns, using its highest severity and all attack types."""
    ranks = F.transform(F.split("severity_levels", ","), severity_rank)
    return {
        "severity": severity_name(F.array_max(ranks)),
        "event_type": F.col("attack_types"),
        "attack_category": F.col("attack_types"),
    }


def build_recommendation(level: Column) -> Column:
    """Build a recommendation for manual investigation, the only kind the rules produce."""
    description = F.concat(
        F.lit("Investigate event "),
        format_nullable(F.col("event_type")),
        F.lit(" from "),
        format_nullable(F.col("source_ip")),
    )
    return F.struct(
        F.lit("investigate").alias("action"),
        F.when(level == "high", "high").otherwise("medium").alias("priority"),
        description.alias("description"),
        F.lit(False).alias("automated"),
    )


def classify_threat(events: DataFrame) -> DataFrame:
    """Add the ``analysis`` struct. Its ``auto_response`` is always false."""
    level = F.col("_level")
    analysis = F.struct(
        level.alias("threat_level"),
        F.when(level == "low", LOW_CONFIDENCE)
        .otherwise(RAISED_CONFIDENCE)
        .alias("confidence"),
        "attack_category",
        F.array(build_recommendation(level)).alias("recommendations"),
        F.lit(False).alias("auto_response"),
    )
    classified_df = events.withColumn("_level", threat_level(F.col("severity")))
    return classified_df.withColumn("analysis", analysis).drop("_level")


def plan_actions(analysed: DataFrame, identity: Column, now: Column) -> DataFrame:
    """Add an ``actions`` array with one pending action per recommendation.

    An action ID combines the event's ``identity`` with the action's array index, so it is unique
    and stable across replays.
    """

    def build_action(recommendation: Column, index: Column) -> Column:
        return F.struct(
            F.concat_ws("_", F.lit("action"), identity, index).alias("id"),
            recommendation["action"].alias("type"),
            recommendation["priority"].alias("priority"),
            recommendation["description"].alias("description"),
            recommendation["automated"].alias("automated"),
            F.lit("pending").alias("status"),
            now.alias("created_at"),
            F.lit(None).cast("timestamp").alias("completed_at"),
        )

    return analysed.withColumn(
        "actions", F.transform("analysis.recommendations", build_action)
    )


def complete_actions(planned: DataFrame, now: Column) -> DataFrame:
    """Mark all actions as completed in rows where ``analysis.auto_response`` is true."""

    def mark_completed(action: Column) -> Column:
        return action.withField("status", F.lit("completed")).withField(
            "completed_at", now
        )

    actions = F.when(
        F.col("analysis.auto_response"), F.transform("actions", mark_completed)
    )
    return planned.withColumn("actions", actions.otherwise(F.col("actions")))


def triage(events: DataFrame, identity: Column, now: Column) -> DataFrame:
    """Add ``threat_intelligence``, ``analysis``, ``actions`` and a ``ts`` timestamp to each event.

    Requires the columns ``severity``, ``event_type``, ``source_ip`` and ``attack_category``. The
    IP reputation is context for the analyst; it does not affect the threat level.
    """
    return (
        events.withColumn("threat_intelligence", builtin_reputation(F.col("source_ip")))
        .withColumn("ts", now)
        .transform(classify_threat)
        .transform(plan_actions, identity, F.col("ts"))
        .transform(complete_actions, F.col("ts"))
    )


def build_alerts(triaged: DataFrame, min_level: str = "low") -> DataFrame:
    """Filter to triaged events at or above ``min_level`` and add a JSON ``alert`` column."""
    level = F.col("analysis.threat_level")
    alert_events = triaged.filter(
        severity_rank(level) >= severity_rank(F.lit(min_level))
    )
    return alert_events.withColumn(
        "alert", to_json("ts", level.alias("threat_level"), "analysis", "actions")
    )


def build_training_records(triaged: DataFrame, time_col: str = "ts") -> DataFrame:
    """Add the ``index_name`` of each event's monthly training table, based on ``time_col``."""
    return triaged.withColumn(
        "index_name", F.concat(F.lit(TRAINING_INDEX_PREFIX), month_of(time_col))
    )


def flatten_verdict(triaged: DataFrame) -> DataFrame:
    """Flatten the analysis and the first action into top-level columns."""
    analysis = F.col("analysis")
    action = F.col("actions")[0]
    analysis_fields = ("threat_level", "confidence", "attack_category", "auto_response")
    return triaged.withColumns(
        {
            **{name: analysis[name] for name in analysis_fields},
            **{name: action[name] for name in ("priority", "description")},
            **{f"action_{name}": action[name] for name in ("id", "type", "status")},
        }
    )


def read_analyses(messages: DataFrame) -> DataFrame:
    """Parse response topic messages into ``analysis``, setting ``reject_reason`` on invalid ones.

    Any incomplete recommendation rejects the whole document, to prevent a partial response.
    """
    recommendations = as_list(field("recommendations"))

    def has_missing_fields(element: Column) -> Column:
        return F.greatest(
            *[get_field(element, name).isNull() for name in _RECOMMENDATION_FIELDS]
        )

    def parse_recommendation(element: Column) -> Column:
        *text_fields, boolean_field = _RECOMMENDATION_FIELDS
        return F.struct(
            *[as_text(get_field(element, name)).alias(name) for name in text_fields],
            as_boolean(get_field(element, boolean_field)).alias(boolean_field),
        )

    analysis = F.struct(
        F.transform(recommendations, parse_recommendation).alias("recommendations"),
        as_boolean(field("auto_response")).alias("auto_response"),
    )
    validation_error = F.when(
        F.exists(recommendations, has_missing_fields), "bad_recommendations"
    )
    fields = Fields(variants=("recommendations", "auto_response"))
    return parse_messages(messages, [topics.RESPONSES], fields).select(
        *messages.columns,
        analysis.alias("analysis"),
        F.coalesce("reject_reason", validation_error).alias("reject_reason"),
    )


def build_ledger_entries(analyses: DataFrame) -> DataFrame:
    """Explode analyses into one row per action, timestamped with the message's arrival time."""
    arrival_time = F.col("appended_at")
    return (
        analyses.transform(plan_actions, message_identity(), arrival_time)
        .transform(complete_actions, arrival_time)
        .select(
            "partition_no",
            "msg_offset",
            F.posexplode_outer("actions").alias("no", "action"),
        )
        .filter(F.col("no").isNotNull())
        .select("partition_no", "msg_offset", "no", "action.*")
        .withColumnsRenamed({name: f"action_{name}" for name in ("no", "id", "type")})
        .distinct()
    )
