"""Detects and redacts credentials using only built-in SQL functions, with no shuffle.

Three regex signatures match well-known secret formats. Other keys are detected by entropy: a
sliding window scans each long run of key characters, and the run is flagged if the Shannon entropy
of any window reaches the threshold for its character class.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import log2
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.corpus import text_or_empty
from tripline.llm.expressions import let, match_spans, prefix_scan, substrings


@dataclass(frozen=True)
class Signature:
    """A secret regex. A match is reported if ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII character set used in keys, with its entropy threshold in bits per character."""

    characters: str
    threshold: float


SIGNATURES = (
    Signature(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Signature("access", "AKIA[A-Z0-9]{16,}"),
    Signature("hex", "[0-9a-f]{24,}"),
)
ENTROPY_KIND = "entropy"
WINDOW = 20
# Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("0-9a-fA-F", 2.9),
    CharacterClass("0-9A-Z", 3.4),
    CharacterClass("0-9a-z", 3.4),
    CharacterClass(r"0-9A-Za-z+/_\-", 3.7),
)
# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    # Placeholders in documentation
    "(?i)example|sample|dummy|placeholder|changeme|x{6}",
    # Sequential characters and keyboard rows
    "(?i)abcdefgh|01234567|12345678|qwertyui",
    # UUIDs, and integrity hashes of scripts and packages
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    "^sha(1|256|384|512)-",
    # Numbers and dates
    "^[^A-Za-z]*+$",
    # Words, and identifiers and paths composed of words
    "^([a-z]*+([0-9]*+[A-Z]{1,5}+[a-z]{2,}+)*+[A-Z]*+[0-9]*+([-_/+=]++|$))++$",
)
PLACEHOLDER = "[REDACTED]"

_ASCII_CODES = 127
_SEPARATORS = r"/_+=\-"
# Replaces an allow-listed segment. It is non-ASCII, so it terminates a run of any character class.
_MASK_CHARACTER = "\ufffd"


def find_secrets(
    docs: DataFrame,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    window: int = WINDOW,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each finding.

    The full ``text`` is scanned. Offsets are zero-based code points, and ``end`` is exclusive.
    Findings of different kinds may overlap; they are sorted by start, then in ``SIGNATURES`` order,
    with ``entropy`` last. The allow list contains regexes and only suppresses entropy findings. A
    pattern starting with ``^`` suppresses an entire run. Any other pattern masks only the segments
    it overlaps, delimited by ``/``, ``_``, ``-``, ``+`` and ``=``, and the rest is still scanned.

    Rows are scanned independently, so duplicate rows and null ids are preserved, and empty input
    gives empty output. Null or empty text has no findings. An existing ``secrets`` column is
    overwritten.
    """
    kinds = F.lit([*(signature.kind for signature in SIGNATURES), ENTROPY_KIND])

    def add_rank(spans: Column, rank: int) -> Column:
        return F.transform(
            spans,
            lambda span: F.struct(
                span.start.alias("start"),
                F.lit(rank).alias("rank"),
                span.end.alias("end"),
            ),
        )

    def to_finding(span: Column) -> Column:
        kind = F.get(kinds, span.rank)
        return F.struct(
            kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
        )

    def scan(text: Column) -> Column:
        spans_by_kind = [_signature_spans(text, signature) for signature in SIGNATURES]
        spans_by_kind.append(_entropy_spans(text, char_classes, window, allow_list))
        spans = F.concat(
            *(add_rank(spans, rank) for rank, spans in enumerate(spans_by_kind))
        )
        return F.transform(F.sort_array(spans), to_finding)

    return docs.withColumn("secrets", let(text_or_empty("text"), scan))


def redact(text: Column, secrets: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each group of overlapping or adjacent findings with a single placeholder.

    Text with no findings, including null text, is returned unchanged.
    """
    valid_text = F.make_valid_utf8(text)
    gap_starts = prefix_scan(secrets.end, F.greatest)
    gap_ends = F.concat(secrets.start, F.array(F.length(valid_text)))
    gaps = F.filter(
        F.zip_with(
            gap_starts,
            gap_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        ),
        lambda gap, index: (gap.start < gap.end)
        | (index == 0)
        | (index == F.size(secrets)),
    )
    redacted = F.array_join(
        let(valid_text, lambda value: substrings(value, gaps)), placeholder
    )
    return F.when(F.size(secrets) > 0, redacted).otherwise(text)


def max_window_entropy(text: Column, window: int) -> Column:
    """Return the maximum sliding-window entropy of ASCII text, in bits per character.

    The result is null if the text is shorter than the window.

    A window's entropy is ``log2(window) - mass / window``, where ``mass`` is the sum of
    ``n log2 n`` over its character counts. Adding or removing a character updates one count and
    one term. Counts are stored as the characters of a short string, which is cheap to update in SQL.
    """
    if not 2 <= window <= _ASCII_CODES:
        raise ValueError(f"The window must hold 2 to {_ASCII_CODES} characters")

    def make_state(
        counts: Column, size: Column, mass: Column, min_mass: Column
    ) -> Column:
        return F.struct(
            counts.alias("counts"),
            size.alias("filled"),
            mass.alias("mass"),
            min_mass.alias("least"),
        )

    def n_log2_n(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def build_events(codes: Column) -> Column:
        """Emit each incoming character's code, preceded by the negated code of any it evicts."""

        def events_at(code: Column, index: Column) -> Column:
            evict_and_add = F.array(-F.get(codes, index - window), code)
            return F.when(index >= window, evict_and_add).otherwise(F.array(code))

        return F.flatten(F.transform(codes, events_at))

    def apply_event(acc: Column, event: Column) -> Column:
        code = F.abs(event)
        delta = F.signum(event).cast("int")
        size = acc.filled + delta

        def update_state(count: Column) -> Column:
            mass = acc.mass + n_log2_n(count + delta) - n_log2_n(count)
            min_mass = F.least(acc.least, F.when(size == window, mass))
            return make_state(
                F.overlay(acc.counts, F.char(count + delta), code), size, mass, min_mass
            )

        return let(F.ascii(F.substr(acc.counts, code, F.lit(1))), update_state)

    initial = make_state(
        F.lit("\0" * _ASCII_CODES), F.lit(0), F.lit(0.0), F.lit(None).cast("double")
    )
    codes = F.transform(F.split(text, ""), lambda character: F.ascii(character))
    return (
        log2(window)
        - F.aggregate(let(codes, build_events), initial, apply_event).least / window
    )


def _signature_spans(text: Column, signature: Signature) -> Column:
    def meets_min_length(span: Column) -> Column:
        value = F.regexp_extract(span.match, signature.pattern, signature.group)
        return F.length(value) >= signature.min_length

    return F.filter(match_spans(text, F.lit(signature.pattern)), meets_min_length)


def _entropy_spans(
    text: Column,
    char_classes: Sequence[CharacterClass],
    window: int,
    allow_list: Sequence[str],
) -> Column:
    """Return the full span of candidates with a high-entropy window, to avoid partial redaction."""
    anchored = [pattern for pattern in allow_list if pattern.startswith("^")]
    unanchored = [pattern for pattern in allow_list if pattern not in anchored]

    def is_allowed(value: Column) -> Column:
        return reduce(or_, map(value.rlike, anchored), F.lit(False))

    def has_high_entropy(candidate: Column, charset: CharacterClass) -> Column:
        runs = F.regexp_extract_all(
            candidate, F.lit(f"[{charset.characters}]{{{window},}}"), 0
        )
        return F.exists(
            runs,
            lambda run: ~is_allowed(run)
            & (max_window_entropy(run, window) >= charset.threshold),
        )

    def has_key(masked: Column) -> Column:
        return reduce(
            or_, (has_high_entropy(masked, charset) for charset in char_classes)
        )

    def is_secret(span: Column) -> Column:
        return ~is_allowed(span.match) & let(
            _mask_matching_segments(span.match, unanchored), has_key
        )

    char_pattern = f"[{''.join(charset.characters for charset in char_classes)}]"
    candidate_pattern = f"(?<!{char_pattern}){char_pattern}{{{window},}}={{0,2}}"
    return F.filter(match_spans(text, F.lit(candidate_pattern)), is_secret)


def _mask_matching_segments(candidate: Column, patterns: Sequence[str]) -> Column:
    """Replace each segment that overlaps a pattern match with the mask character."""
    for pattern in patterns:
        candidate = F.regexp_replace(candidate, pattern, _MASK_CHARACTER)
    # Anchor the match at the start of a segment to avoid quadratic time on very long segments.
    segment_pattern = f"(?<![^{_SEPARATORS}])[^{_SEPARATORS}{_MASK_CHARACTER}]*+{_MASK_CHARACTER}[^{_SEPARATORS}]*+"
    return F.regexp_replace(candidate, segment_pattern, _MASK_CHARACTER)
