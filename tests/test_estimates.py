"""Compare approximate jobs with exact results on data large enough to force approximation."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.support import (
    START,
    append_input_file,
    event,
    records,
    collect_sorted_tuples,
)
from tripline.plans import statistics


@pytest.fixture(scope="module")
def traffic(tmp_path_factory):
    """Generate three days of events from about 100,000 sources, a third from one hot key."""
    rng, size = np.random.default_rng(11), 240_000
    shares = {"hot": 0.33, "": 0.006, "just in": 0.0052, "just out": 0.0037, None: 0.01}
    sources = rng.choice(
        [*shares, "rare"], size, p=[*shares.values(), 1 - sum(shares.values())]
    )
    times = START + pd.to_timedelta(rng.choice([0, 1, 7], size), unit="D")
    pdf = pd.DataFrame(
        {
            "event_time": times.as_unit("us"),
            "source_ip": np.where(
                sources == "rare", rng.integers(0, 150_000, size).astype(str), sources
            ),
            "country": rng.choice(["XA", None], size, p=[0.999, 0.001]),
            "lag": rng.integers(-50, 400, size) ** 3 // 1000,
        }
    )
    pdf["ingested_at"] = (
        pdf.event_time + pd.to_timedelta(pdf.lag, unit="s")
    ).dt.as_unit("us")
    data_dir = tmp_path_factory.mktemp("traffic")
    append_input_file(data_dir, "raw_events", pa.Table.from_pandas(pdf))
    return str(data_dir), pdf.assign(
        day=pdf.event_time.dt.date, country=pdf.country.fillna("-")
    )


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def test_daily_unique_source_estimates_are_within_five_percent(spark, traffic):
    data_dir, pdf = traffic
    estimates_df = statistics.estimate_unique_sources(spark, data_dir)
    assert collect_sorted_tuples(
        estimates_df, "event_date", "event_count", "unique_sources"
    ) == [
        (day, len(group), approx_count(group.source_ip.nunique()))
        for day, group in pdf.groupby("day")
    ]


def test_unique_sources_include_empty_ip_and_exclude_null(spark, tmp_path):
    append_input_file(
        tmp_path, "raw_events", [event(1, 0, "", event_type="empty"), event(2, 0, None)]
    )
    estimates_df = statistics.estimate_unique_sources(spark, str(tmp_path))
    assert collect_sorted_tuples(estimates_df, "event_type", "unique_sources") == [
        (None, 0),
        ("empty", 1),
    ]


def test_rolling_estimates_use_stored_sketches_without_original_events(
    spark, traffic, tmp_path
):
    data_dir, pdf = traffic
    statistics.estimate_rolling_unique_sources(spark, data_dir, str(tmp_path))
    append_input_file(tmp_path, "raw_events", [event(1, 0, "hot", country="XA")])
    estimates = collect_sorted_tuples(
        statistics.estimate_rolling_unique_sources(spark, str(tmp_path), str(tmp_path))
    )

    assert len(estimates) == 6
    for day, country, *counts in estimates:
        history_pdf = pdf[(pdf.country == (country or "-")) & (pdf.day <= day)]
        windows = [
            history_pdf[history_pdf.day > day - timedelta(days=days)]
            for days in (1, 7, 999)
        ]
        assert counts == [
            approx_count(window.source_ip.nunique()) for window in windows
        ]


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, traffic):
    data_dir, pdf = traffic
    estimates = records(statistics.estimate_ingest_lag_percentiles(spark, data_dir))
    assert sum(estimate["row_count"] for estimate in estimates) == len(pdf)
    for estimate in estimates:
        lags = np.sort(pdf.lag[pdf.ingested_at.dt.date == estimate["ingest_date"]])
        assert estimate["late_rows"] == (lags > 60).sum()
        for percentile in (50, 95, 99):
            low = lags[max(math.floor((percentile - 0.5) / 100 * len(lags)) - 1, 0)]
            high = lags[
                min(math.ceil((percentile + 0.5) / 100 * len(lags)), len(lags) - 1)
            ]
            assert low <= estimate[f"lag_p{percentile}"] <= high


def test_finds_all_heavy_hitters_with_counts_within_tolerance(spark, traffic):
    data_dir, pdf = traffic
    heavy_hitters = collect_sorted_tuples(
        statistics.estimate_heavy_hitters(spark, data_dir)
    )
    for day, group in pdf.groupby("day"):
        counts = group.source_ip.value_counts()
        total = counts.sum()
        actual = {
            source: metrics
            for event_date, source, *metrics in heavy_hitters
            if event_date == day
        }
        assert set(counts[counts >= 0.005 * total].index) <= set(actual)
        for source, metrics in actual.items():
            assert counts[source] >= 0.004 * total
            assert metrics == [total, pytest.approx(counts[source], abs=0.001 * total)]
