"""Classifies URLs using manual rules and host reputation.

Reputation is a hierarchical beta-binomial model: a host's bad-page rate has a prior centered on the
rate of its registered domain, the domain's on its public suffix, and the suffix's on the global
rate. Each prior's strength is estimated from the variance between siblings. Hosts with few or no
labels shrink toward the parent rate, while hosts with many are scored mostly on their own data.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripline.llm.corpus import text_or_empty, flatten_struct
from tripline.llm.expressions import typed_literal
from tripline.operators.joins import prepare_lookup_side
from tripline.session import scratch_table

# Under a country-code TLD these labels are part of the public suffix, as in co.uk.
REGISTRY_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)
# Hosting services whose subdomains belong to unrelated owners.
SHARED_SUFFIXES = (
    "appspot.com",
    "blogspot.com",
    "github.io",
    "gitlab.io",
    "herokuapp.com",
    "netlify.app",
    "pages.dev",
    "vercel.app",
    "wordpress.com",
)
# Prior strength as a pseudo-count of pages. The default applies when sibling data is insufficient.
MIN_STRENGTH = 1.0
MAX_STRENGTH = 1000.0
DEFAULT_STRENGTH = 10.0

_LEVELS = ("site", "domain", "suffix", "world")
_NOISE_PAGES = 30
_COUNT_COLUMNS = ("pages", "bad")
_URL_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Assigns a ``verdict`` to URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""


def filter_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = SHARED_SUFFIXES,
) -> DataFrame:
    """Classify each page's ``url``, given ``labels`` with ``url`` and ``bad`` columns.

    Adds ``host`` (the part after the first ``://``, with A-Z lowercased), ``path``, ``rule`` (the
    longest match, the earliest on ties), the host's posterior ``bad_rate``, the ``lower_bound`` of
    that rate at the given ``confidence``, and ``verdict``. A matching rule sets the verdict;
    otherwise it is ``block`` if the bound exceeds ``max_bad_rate``, and ``allow`` if not.

    A URL that is null or lacks ``://`` has an empty host and path and no reputation, and is
    allowed. Labels with such a URL or a null ``bad`` are ignored, and duplicate labels each count.
    With no labels, only rules can block. Returns one row per page, overwriting any existing output
    columns.
    """
    unlabelled = pages.select("url", F.lit(None).cast("boolean").alias("bad"))
    labelled = labels.select("url", F.col("bad").cast("boolean"))
    reputation = compute_host_reputation(
        labelled.union(unlabelled), confidence, suffixes
    )
    host, path = split_url(text_or_empty("url"))
    reputation_verdict = F.when(F.col("lower_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    classified = (
        pages.select(
            F.struct("*").alias("page"), host.alias("host"), path.alias("path")
        )
        .withColumn("site", _normalize_host(F.col("host")))
        .join(
            prepare_lookup_side(reputation.select("site", "bad_rate", "lower_bound")),
            "site",
            "left",
        )
        .withColumn("fit", _longest_matching_rule(F.col("host"), F.col("path"), rules))
        .withColumn("rule", F.concat("fit.host", "fit.path"))
        .withColumn("verdict", F.coalesce("fit.verdict", reputation_verdict))
    )
    return flatten_struct(
        classified, "page", "host", "path", "rule", "verdict", "bad_rate", "lower_bound"
    )


def split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into its host (including any userinfo and port) and path."""
    host = F.translate(
        F.regexp_extract(url, _URL_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )
    return host, F.regexp_extract(url, _URL_PATTERN, 2)


def compute_host_reputation(
    labels: DataFrame,
    confidence: float = 0.95,
    suffixes: Sequence[str] = SHARED_SUFFIXES,
) -> DataFrame:
    """Compute reputation per ``site`` (host without userinfo or port) from ``url`` and ``bad``.

    Each row has the site's ``domain`` and ``suffix``, its counts of labelled ``pages`` and ``bad``
    pages, and its beta posterior: ``alpha``, ``beta``, the mean ``bad_rate`` and ``lower_bound``.
    """
    # Bottom-up pass: aggregate each level's weighted counts into its parent level.
    nodes = scratch_table(_count_pages_by_site(labels, suffixes))
    levels = []
    for depth, parent in enumerate(_LEVELS[1:], 1):
        strength = _estimate_prior_strength(nodes, parent)
        # Pages within a site are correlated, so cap the effective sample size that the site
        # contributes to its parent at about the prior strength.
        weight = (strength + 1) / (strength + F.greatest("pages", F.lit(1.0)))
        nodes = nodes.withColumns(
            {f"passed_{name}": weight * F.col(name) for name in _COUNT_COLUMNS}
        )
        levels.append((nodes, parent, strength))
        totals = [F.sum(f"passed_{name}").alias(name) for name in _COUNT_COLUMNS]
        nodes = scratch_table(nodes.groupBy(*_LEVELS[depth:]).agg(*totals))

    # Top-down pass: each child's prior is the parent's posterior minus its own contribution.
    nodes = _with_posterior(nodes, F.lit(0.5), MIN_STRENGTH)
    for children, parent, strength in reversed(levels):
        parent_posteriors = prepare_lookup_side(nodes.select(parent, "alpha", "beta"))
        leave_one_out_count = F.col("alpha") + F.col("beta") - F.col("passed_pages")
        prior_rate = (F.col("alpha") - F.col("passed_bad")) / leave_one_out_count
        nodes = _with_posterior(
            children.join(parent_posteriors, parent), prior_rate, strength
        )

    alpha, beta = F.col("alpha"), F.col("beta")
    return nodes.select(
        *_LEVELS[:-1],
        *(F.col(name).cast("long") for name in _COUNT_COLUMNS),
        alpha,
        beta,
        (alpha / (alpha + beta)).alias("bad_rate"),
        beta_lower_bound(alpha, beta, confidence).alias("lower_bound"),
    )


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the one-sided lower bound of a beta distribution. ``confidence`` must exceed 0.5.

    Uses Paulson's cube-root approximation (1942), which is biased toward 0 if a parameter is tiny.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = F.greatest(beta, F.lit(0.5))
    var_a, var_b = 1 / (9 * alpha), 1 / (9 * beta)
    mean_a, mean_b = 1 - var_a, 1 - var_b
    margin = mean_a**2 - z**2 * var_a
    root = margin / (mean_a * mean_b + z * F.sqrt(margin * var_b + mean_b**2 * var_a))
    odds = alpha * root**3
    is_positive = 9 * alpha - 1 > 3 * z * F.sqrt(F.abs(alpha))
    return F.when(is_positive, odds / (odds + beta)).otherwise(0.0)


def _normalize_host(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", "")


def _count_pages_by_site(labels: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Count labelled and bad pages per site. An IP address is treated as its own domain."""
    registry_pattern = rf"(?:{'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}"
    suffix_pattern = "|".join([*map(re.escape, suffixes), registry_pattern, "[^.]*+"])
    site = F.col("site")
    is_ip_address = site.rlike(r"^(\[.*|[0-9.]+)$")
    domain = F.expr("substring_index(site, '.', -size(split(suffix, '[.]')) - 1)")
    return (
        labels.groupBy(
            _normalize_host(split_url(text_or_empty("url"))[0]).alias("site")
        )
        .agg(F.count("bad").alias("pages"), F.count_if("bad").alias("bad"))
        .filter(site != "")
        .withColumn(
            "suffix", F.regexp_extract(site, rf"(?:^|\.)({suffix_pattern})\z", 1)
        )
        .withColumn("domain", F.when(is_ip_address, site).otherwise(domain))
        .withColumn("suffix", F.when(is_ip_address, "").otherwise(F.col("suffix")))
        .withColumn("world", F.lit(""))
    )


def _estimate_prior_strength(nodes: DataFrame, parent: str) -> float:
    """Estimate the beta-binomial prior strength, in pages, using ANOVA across sibling nodes."""
    pages = F.col("pages").cast("double")
    bad = F.col("bad").cast("double")
    # Downweight large nodes so that one huge, homogeneous node cannot deflate the noise estimate.
    weight = F.least(F.lit(1.0), _NOISE_PAGES / pages)
    group_stats = (
        nodes.filter(pages > 0)
        .groupBy(parent)
        .agg(
            (F.sum(bad * bad / pages) - F.sum(bad) ** 2 / F.sum(pages)).alias(
                "between"
            ),
            (F.count("*") - 1).alias("between_freedom"),
            F.sum(weight * (bad - bad * bad / pages)).alias("within"),
            F.sum(weight * (pages - 1)).alias("within_freedom"),
            (F.sum(pages) - F.sum(pages * pages) / F.sum(pages)).alias("spread"),
        )
    )
    total = group_stats.agg(
        *(F.sum(name).alias(name) for name in group_stats.columns[1:])
    ).first()
    if not total.between_freedom or total.within_freedom < 1:
        return DEFAULT_STRENGTH
    within_variance = total.within / total.within_freedom
    between_variance = (
        total.between - total.between_freedom * within_variance
    ) / total.spread
    if between_variance <= 0:
        return MAX_STRENGTH if within_variance > 0 else DEFAULT_STRENGTH
    return min(max(within_variance / between_variance, MIN_STRENGTH), MAX_STRENGTH)


def _with_posterior(nodes: DataFrame, prior_rate: Column, strength: float) -> DataFrame:
    return nodes.withColumns(
        {
            "alpha": strength * prior_rate + F.col("bad"),
            "beta": strength * (1 - prior_rate) + F.col("pages") - F.col("bad"),
        }
    )


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    def matches(rule: Column) -> Column:
        is_subdomain = host.endswith(F.concat(F.lit("."), rule.host))
        return ((host == rule.host) | is_subdomain) & path.startswith(rule.path)

    sorted_rules = sorted(
        map(vars, rules), key=lambda rule: -len(rule["host"] + rule["path"])
    )
    rule_array = typed_literal(
        sorted_rules, "array<struct<verdict string, host string, path string>>"
    )
    return F.get(F.filter(rule_array, matches), 0)
