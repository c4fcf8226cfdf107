"""Tests for model training, scoring and accuracy on held-out events."""

import numpy as np
import pandas as pd
import pytest

from tests.support import append_input_file, event, records, collect_sorted_tuples
from tripline.plans import learning
from tripline.plans.defaults import TRAINING_END
from tripline.sources import layouts
from tripline.sources.models import ModelStore
from tripline.sources.tables import Table
from tripline.streaming.job import StreamOptions
from tripline.streaming.scoring import threat_scoring_stream


@pytest.fixture(scope="module")
def events(sample_dir):
    events_pdf = pd.read_parquet(f"{sample_dir}/raw_events.parquet")
    return events_pdf.drop_duplicates("event_id").set_index("event_id")


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("threat"))
    holdout_df = learning.train_threat_model(spark, sample_dir, model_dir)
    return model_dir, holdout_df.toPandas().set_index("event_id")


def area_under_roc(scores, labels):
    n_pos, n_neg = labels.sum(), (1 - labels).sum()
    return (scores.rank()[labels == 1].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


def test_threat_model_outperforms_risk_score_on_holdout(spark, events, trained):
    model_dir, holdout_pdf = trained
    is_holdout = events.ingested_at >= TRAINING_END
    assert set(holdout_pdf.index) == set(
        events[is_holdout & events.verdict.isin([0, 1])].index
    )

    auc = area_under_roc(holdout_pdf.threat_probability, holdout_pdf.verdict)
    assert auc > max(
        0.75,
        area_under_roc(
            events.risk_score[holdout_pdf.index].fillna(0), holdout_pdf.verdict
        ),
    )
    brier_score = ((holdout_pdf.verdict - holdout_pdf.threat_probability) ** 2).mean()
    baseline_brier_score = (
        (holdout_pdf.verdict - events.verdict[~is_holdout].mean()) ** 2
    ).mean()
    assert brier_score < baseline_brier_score
    [saved_metrics] = collect_sorted_tuples(
        Table(spark, model_dir, layouts.THREAT_MODEL_QUALITY).read()
    )
    assert saved_metrics == pytest.approx(
        (1, len(holdout_pdf), auc, brier_score, baseline_brier_score), rel=0.01
    )


def test_stream_scores_all_events_and_matches_batch_scores(
    spark, sample_dir, events, trained
):
    _, holdout_pdf = trained
    scored_pdf = (
        threat_scoring_stream(spark, sample_dir).toPandas().set_index("event_id")
    )
    assert sorted(scored_pdf.index) == sorted(events.index)
    assert np.allclose(
        scored_pdf.threat_probability[holdout_pdf.index],
        holdout_pdf.threat_probability,
        atol=1e-9,
    )
    assert (scored_pdf.predicted_threat == (scored_pdf.threat_probability >= 0.5)).all()


def test_saved_model_scores_edge_case_events_once_across_restarts(
    spark, trained, tmp_path
):
    options = StreamOptions(str(tmp_path / "out"))
    unseen_values = {"event_type": "never seen", "severity": "", "risk_score": 1e300}
    first_batch = [event(1, None, None), event(2, 0, verdict=1, **unseen_values)]
    for batch in (first_batch, [*first_batch, event(3, 0, verdict=0, **unseen_values)]):
        append_input_file(tmp_path, "raw_events", batch)
        scored_df = threat_scoring_stream(
            spark, str(tmp_path), options, model_dir=trained[0]
        )
    ids, scores = zip(
        *collect_sorted_tuples(scored_df, "event_id", "threat_probability")
    )
    assert (
        ids == (1, 2, 3)
        and 0 < min(scores) <= max(scores) < 1
        and scores[1] == scores[2]
    )


def test_missing_labels_or_model_raise_descriptive_errors(spark, tmp_path):
    append_input_file(tmp_path, "raw_events", [event(1, 0)])
    with pytest.raises(ValueError, match="no events with a verdict"):
        learning.train_threat_model(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="No model"):
        threat_scoring_stream(spark, str(tmp_path), model_dir=str(tmp_path))


def test_risk_model_outperforms_mean_baseline_on_holdout(
    spark, sample_dir, events, tmp_path
):
    predictions_pdf = learning.train_risk_score_model(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    is_train = events.risk_score.notna() & (events.ingested_at < TRAINING_END)
    assert sorted(predictions_pdf.event_id) == sorted(events[~is_train].index)
    assert predictions_pdf.predicted_risk.between(0, 100).all()

    holdout_pdf = predictions_pdf[predictions_pdf.role == "test"]
    rmse = np.sqrt(((holdout_pdf.risk_score - holdout_pdf.predicted_risk) ** 2).mean())
    baseline_rmse = np.sqrt(
        ((holdout_pdf.risk_score - events.risk_score[is_train].mean()) ** 2).mean()
    )
    assert rmse <= 0.6 * baseline_rmse
    [saved_metrics] = records(
        Table(spark, str(tmp_path), layouts.RISK_MODEL_QUALITY).read()
    )
    assert saved_metrics["rmse"] == pytest.approx(rmse)


def test_sources_form_five_compact_clusters(spark, sample_dir, events, tmp_path):
    clusters_df = learning.cluster_source_behaviour(spark, sample_dir, str(tmp_path))
    sources_pdf = clusters_df.toPandas().set_index("source_ip").sort_index()
    by_source = events.assign(lured=events.source_type == "honeypot").groupby(
        "source_ip"
    )
    assert list(sources_pdf.event_count) == list(by_source.size())
    assert list(sources_pdf.targets) == list(by_source.destination_ip.nunique())
    assert np.allclose(sources_pdf.honeypot_share, by_source.lured.mean())

    features = np.log1p(sources_pdf[["event_count", "targets"]]).join(
        sources_pdf.filter(like="_share")
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(sources_pdf.cluster_no).mean()
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == sources_pdf.cluster_no).mean() >= 0.95
    assert (
        squared_distances[range(len(sources_pdf)), sources_pdf.cluster_no].sum()
        <= 0.6 * (features.values**2).sum()
    )
    saved_model = ModelStore(spark, str(tmp_path), learning.BEHAVIOUR_MODEL).load()
    assert len(saved_model.stages[-1].clusterCenters()) == 5


def test_sources_with_same_behaviour_share_a_cluster(spark, tmp_path):
    append_input_file(
        tmp_path,
        "raw_events",
        [event(1, 0, "a"), event(2, None, "b"), event(3, 0, None)],
    )
    [(_, cluster_a), (_, cluster_b)] = collect_sorted_tuples(
        learning.cluster_source_behaviour(spark, str(tmp_path)),
        "source_ip",
        "cluster_no",
    )
    assert cluster_a == cluster_b


@pytest.mark.parametrize("sources", [[], ["a", "b"], ["a", "b", "b"]])
def test_cluster_model_is_saved_with_few_or_no_distinct_feature_vectors(
    spark, tmp_path, sources
):
    append_input_file(
        tmp_path,
        "raw_events",
        [event(n, 0, source) for n, source in enumerate(sources)],
    )
    clusters_df = learning.cluster_source_behaviour(spark, str(tmp_path), str(tmp_path))
    assert [
        source for (source,) in collect_sorted_tuples(clusters_df, "source_ip")
    ] == sorted(set(sources))
    assert len(set(collect_sorted_tuples(clusters_df, "cluster_no"))) == len(
        set(map(sources.count, sources))
    )
    assert ModelStore(spark, str(tmp_path), "source_behaviour").versions() == [1]
