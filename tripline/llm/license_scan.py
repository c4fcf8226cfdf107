"""License detection using only built-in SQL functions, without a shuffle.

Text is normalized to lower-cased words joined by single spaces, so rules are insensitive to case,
punctuation, comment markers and line breaks. A rule's regex only runs on texts that contain all of
its keywords. For most texts, this prefilter leaves only a few rules to evaluate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.corpus import text_or_empty
from tripline.llm.expressions import typed_literal, let, match_spans, prefix_scan
from tripline.llm.license_rules import RULES, Rule

# A run of digits, lower-case letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULES_TYPE = """array<struct<
    rule int, label string, keywords array<string>, pattern string, confidence double>>"""


def find_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan the full ``text`` and add license detection columns. Earlier rules take priority.

    - ``n_words``: the number of words.
    - ``detections``: each match's ``rule`` (its index in ``rules``), ``label``, ``confidence``,
      ``start`` and ``end`` (0-based word offsets, end exclusive), and ``suppressed`` flag. A match
      nested in a longer one is suppressed, e.g. "CC BY" within "CC BY-NC". Among the remaining
      matches, any that coincides or overlaps with a higher-priority match is suppressed.
    - ``licenses``: the sorted, distinct labels of the unsuppressed matches.
    - ``score``: their maximum confidence, or 0 if there are none.

    Rows are scanned independently, so duplicate rows and null ids are preserved, and empty input
    produces empty output. Null text is treated as empty. Existing columns with these four names are
    overwritten.
    """

    def scan(words: Column) -> Column:
        detections = let(_match_rules(words, rules), _mark_suppressed)
        return F.struct(
            F.size(words).cast("long").alias("n_words"), detections.alias("found")
        )

    words = F.regexp_extract_all(F.lower(text_or_empty("text")), F.lit(WORD_PATTERN), 0)
    scan_result = F.col("detections")
    unsuppressed = F.filter("detections", lambda match: ~match.suppressed)
    return (
        docs.withColumn("detections", let(words, scan))
        .withColumns({"n_words": scan_result.n_words, "detections": scan_result.found})
        .withColumn("licenses", F.sort_array(F.array_distinct(unsuppressed.label)))
        .withColumn(
            "score", F.coalesce(F.array_max(unsuppressed.confidence), F.lit(0.0))
        )
    )


def _match_rules(words: Column, rules: Sequence[Rule]) -> Column:
    """Return all rule matches, sorted by start offset, then longest first, then by priority."""
    # Every word is preceded by one space, so counting spaces gives offsets and lengths in words.
    rule_table = [
        {**vars(rule), "rule": index, "pattern": f" (?:{rule.pattern})(?= )"}
        for index, rule in enumerate(rules)
    ]
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})

    def count_spaces(text: Column) -> Column:
        return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))

    def match_rule(text: Column, rule: Column) -> Column:
        return F.transform(
            match_spans(text, rule.pattern, count_spaces),
            lambda span: F.struct(
                span.start.alias("start"),
                (-span.end).alias("narrowness"),
                *(rule[name].alias(name) for name in ("rule", "label", "confidence")),
                span.end.alias("end"),
            ),
        )

    def match_candidate_rules(doc_keywords: Column) -> Column:
        candidates = F.filter(
            typed_literal(rule_table, _RULES_TYPE),
            lambda rule: F.forall(
                rule.keywords, lambda word: F.array_contains(doc_keywords, word)
            ),
        )
        matches = let(
            F.concat(F.lit(" "), F.concat_ws(" ", words), F.lit(" ")),
            lambda text: F.flatten(
                F.transform(candidates, lambda rule: match_rule(text, rule))
            ),
        )
        return F.when(F.size(doc_keywords) > 0, F.sort_array(matches)).otherwise(
            F.array()
        )

    return let(
        F.array_intersect(words, typed_literal(keywords, "array<string>")),
        match_candidate_rules,
    )


def _mark_suppressed(detections: Column) -> Column:
    """Flag sorted detections that are nested in another or overlap a higher-priority one."""

    def add_flag(match: Column, suppressed: Column) -> Column:
        names = ("start", "end", "rule", "label", "confidence")
        fields = [match[name].alias(name) for name in names]
        return F.struct(*fields, suppressed.alias("suppressed"))

    def suppress_by_priority(outermost: Column) -> Column:
        def flag_overlap(match: Column, index: Column) -> Column:
            # Starts and ends strictly increase, so an n-word match overlaps at most n on each side.
            radius = match.end - match.start
            window = F.slice(
                outermost, F.greatest(index + 1 - radius, F.lit(1)), 2 * radius + 1
            )

            def suppresses_match(other: Column) -> Column:
                overlaps = (other.start < match.end) & (match.start < other.end)
                return overlaps & (other.rule < match.rule)

            return add_flag(match, F.exists(window, suppresses_match))

        return F.transform(outermost, flag_overlap)

    def resolve_overlaps(flagged: Column) -> Column:
        nested = F.filter(flagged, lambda match: match.suppressed)
        outermost = F.filter(flagged, lambda match: ~match.suppressed)
        return F.sort_array(F.concat(nested, let(outermost, suppress_by_priority)))

    max_ends = F.slice(prefix_scan(detections.end, F.greatest), 1, F.size(detections))
    flagged = F.zip_with(
        detections, max_ends, lambda match, end: add_flag(match, match.end <= end)
    )
    return let(flagged, resolve_overlaps)
