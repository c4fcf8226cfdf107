"""Group shell commands that differ only in names, addresses and payloads into families."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.functions.text import matches_fully
from tripline.session import materialize

_SEPARATOR = r"&&|\|\||[;|&\n]"
_REDIRECTION = r"\d?[<>]++(?:&\d)?"
_WORD = r"""(?:"[^"]*+"|'[^']*+'|[^\s;|&<>])++"""
_TOKEN = f"{_SEPARATOR}|{_REDIRECTION}|{_WORD}"
_OPTION = r"--?[A-Za-z][\w-]*+"

# Placeholders for variable tokens. The first pattern that matches the whole token is used.
_TOKEN_TYPE_PATTERNS = {
    "<url>": r"""["']?\w++://(?s:.*)""",
    "<ip>": r"\d{1,3}(?:\.\d{1,3}){3}(?::\d+)?",
    "<num>": r"\d+",
    "<text>": r"""["'](?s:.*)""",
    "<path>": r"[~.]*+/(?s:.*)",
    "<data>": r"[\w+/=\\]{32,}+",
}


def _classify_token(token: Column) -> Column:
    return F.coalesce(
        *[
            F.when(matches_fully(token, pattern), token_type)
            for token_type, pattern in _TOKEN_TYPE_PATTERNS.items()
        ]
    )


def _mask_arguments(tokens: Column) -> Column:
    """Replace all tokens except program names, options and operators with type placeholders."""

    def mask_token(token: Column, index: Column) -> Column:
        starts_command = (index == 0) | matches_fully(
            F.get(tokens, index - 1), _SEPARATOR
        )
        return F.coalesce(
            F.when(
                matches_fully(token, f"{_SEPARATOR}|{_REDIRECTION}|{_OPTION}"), token
            ),
            _classify_token(token),
            F.when(starts_command, F.lower(token)),
            F.lit("<name>"),
        )

    return F.transform(tokens, mask_token)


def group_command_families(commands: DataFrame) -> DataFrame:
    """Group shell commands by their masked tokens and build a template for each family.

    The template keeps arguments that are constant within the family, such as the ``+x`` of
    ``chmod``, and uses type placeholders for the rest. Commands are never compared pairwise.
    """
    tokenized = materialize(
        commands.withColumn("tokens", F.regexp_extract_all("command", F.lit(_TOKEN), 0))
        .filter(F.col("command").rlike(r"\S"))
        .withColumn("outline", _mask_arguments(F.col("tokens")))
        .withColumn(
            "family_id", F.substring(F.sha2(F.array_join("outline", " "), 256), 1, 24)
        )
    )
    is_constant = F.min("token") == F.max("token")
    template_token = F.when(is_constant, F.min("token")).otherwise(F.col("kind"))
    ordered_tokens = F.sort_array(F.collect_list(F.struct("place", "part")))["part"]
    templates = (
        tokenized.select("family_id", "tokens", "outline")
        .distinct()
        .select(
            "family_id",
            F.posexplode(F.arrays_zip("tokens", "outline")).alias("place", "pair"),
        )
        .selectExpr(
            "family_id", "place", "pair.tokens AS token", "pair.outline AS kind"
        )
        .groupBy("family_id", "place", "kind")
        .agg(template_token.alias("part"))
        .groupBy("family_id")
        .agg(F.array_join(ordered_tokens, " ").alias("template"))
    )
    usage_stats = tokenized.groupBy("family_id").agg(
        F.count("*").alias("commands"),
        F.count_distinct("command").alias("variants"),
        F.count_distinct("source_ip").alias("sources"),
        F.count_distinct("session_id").alias("sessions"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
        F.min("command").alias("example"),
    )
    return templates.join(usage_stats, "family_id")
