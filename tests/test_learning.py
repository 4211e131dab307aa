"""Tests for the ML models: held-out quality, data leakage, reuse, edge cases and empty input."""

from collections import Counter, defaultdict
from itertools import islice

import numpy as np
import pytest

from chaintally.crosscheck import add_shared_definitions
from chaintally.learning.anomalies import FLOWS, address_anomaly_scores
from chaintally.learning.recommendations import token_recommendations
from chaintally.learning.returning import address_return_prediction
from chaintally.learning.segments import FEATURE_COLUMNS, address_segments
from chaintally.learning.token_standards import LABELS, token_standard_classifier
from tests.comparing import (
    list_files_with_mtimes,
    run_sql,
    sorted_rows,
    read_stored_rows,
)
from tests.ledgers import make_contract, transaction, transfer, utc
from tests.odd_ledger import generate_edge_case_tables

RUN_DATE = utc("2019-04-14")


def _read_model_report(output_dir) -> list[tuple]:
    return read_stored_rows(next(output_dir.glob("models/*/version=1/report")))


def _train_and_assert_model_reused(job, spark, data_dir, output_dir):
    """Train a model and assert that the saved model gives the same rows without retraining."""
    predictions = job(spark, data_dir, output_dir=output_dir).toArrow()
    saved_files = list_files_with_mtimes(output_dir)
    rescored_df = job(spark, data_dir, reuse_model=True, output_dir=output_dir)
    assert sorted_rows(rescored_df) == sorted_rows(predictions)
    assert list_files_with_mtimes(output_dir) == saved_files
    return predictions.to_pandas()


def test_classifier_halves_majority_class_baseline_error(spark, medium_data, output):
    predictions = _train_and_assert_model_reused(
        token_standard_classifier, spark, medium_data, output
    )
    labelled = predictions[predictions.label.notna()]
    test_set = labelled[labelled.held_out]
    majority_label = labelled[~labelled.held_out].label.mode()[0]
    error_rate = (test_set.label != test_set.predicted).mean()
    assert set(predictions.predicted) == set(LABELS)
    assert error_rate <= (test_set.label != majority_label).mean() / 2
    assert _read_model_report(output) == [(len(test_set), pytest.approx(error_rate))]


def test_held_out_labels_do_not_leak_into_training(spark, make_data):
    training = [
        make_contract(f"{n}f", fungible=True, selectors=["pay", None]) for n in range(5)
    ]
    held_out = [make_contract(f"{n}0", nft=True, selectors=["pay"]) for n in range(50)]
    data_dir = make_data(
        contracts=[*training, *held_out, make_contract("bare", selectors=None)]
    )
    classified_df = token_standard_classifier(spark, data_dir)
    predictions = dict(classified_df.select("address", "predicted").collect())
    assert predictions.pop("bare") in LABELS
    assert set(predictions.values()) == {"fungible"}


def test_segment_clusters_are_compact_and_converged(spark, medium_data, output):
    predictions = _train_and_assert_model_reused(
        address_segments, spark, medium_data, output
    )
    features = np.log1p(predictions[list(FEATURE_COLUMNS)].astype(float))
    centroids = features.groupby(predictions.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(predictions)), predictions.segment
    ]
    assert list(centroids.index) == list(range(8))
    assert (
        assigned_sq_distances.sum()
        <= 0.3 * ((features - features.mean()) ** 2).to_numpy().sum()
    )
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.95
    assert {
        segment: size for segment, size, *_ in _read_model_report(output)
    } == Counter(predictions.segment)


def test_edge_case_features_are_exact_and_identical_features_share_segment(
    spark, odd_data
):
    expected_features = defaultdict(lambda: np.zeros(len(FEATURE_COLUMNS)))
    for row in generate_edge_case_tables()["native_transactions"]:
        sender = row["from_address"]
        receiver = row["to_address"]
        coins = (row["value"] or 0) / 1e18
        if coins > 0 and sender != receiver and None not in (sender, receiver):
            expected_features[sender] += (1, 0, coins, 0)
            expected_features[receiver] += (0, 1, 0, coins)

    segment_by_features = {}
    for address, *features, segment in address_segments(spark, odd_data).collect():
        assert features == pytest.approx(
            expected_features.pop(address), rel=1e-12, abs=0
        )
        assert segment_by_features.setdefault(tuple(features), segment) == segment
    assert not expected_features


def test_return_model_meets_auc_threshold_and_beats_constant_baseline(
    spark, medium_data, output
):
    predictions = _train_and_assert_model_reused(
        address_return_prediction, spark, medium_data, output
    )
    positives = predictions.returned.sum()
    negatives = (~predictions.returned).sum()
    auc = (
        predictions.probability.rank()[predictions.returned].mean()
        - (positives + 1) / 2
    ) / negatives
    brier_score = ((predictions.probability - predictions.returned) ** 2).mean()
    baseline_score = predictions.returned.var(ddof=0)
    assert auc >= 0.78
    assert brier_score <= 0.85 * baseline_score
    assert _read_model_report(output) == [
        pytest.approx((auc, brier_score, baseline_score), abs=0.001)
    ]


def test_rows_on_or_after_run_date_do_not_affect_probabilities(
    spark, odd_data, make_data
):
    transactions = generate_edge_case_tables()["native_transactions"]
    history_dir = make_data(
        native_transactions=[
            row for row in transactions if row["block_timestamp"] < RUN_DATE
        ]
    )

    def predict_probabilities(data_dir: str) -> dict[str, float]:
        return dict(
            address_return_prediction(spark, data_dir).drop("returned").collect()
        )

    assert predict_probabilities(odd_data) == pytest.approx(
        predict_probabilities(history_dir), abs=1e-6
    )


def _load_received_tokens(data_dir: str) -> tuple[dict[str, set], dict[str, set]]:
    sql = """
        SELECT to_address, token_address, min(block_timestamp) FROM transfers
        WHERE to_address IS NOT NULL GROUP BY ALL"""
    seen_by_address = defaultdict(set)
    held_out_by_address = defaultdict(set)
    for address, token, first_received_at in sorted_rows(
        run_sql(add_shared_definitions(sql), data_dir)
    ):
        (seen_by_address if first_received_at < RUN_DATE else held_out_by_address)[
            address
        ].add(token)
    return seen_by_address, held_out_by_address


def _validate_recommendations(
    predictions, seen_by_address: dict[str, set]
) -> dict[str, set]:
    all_tokens = set.union(*seen_by_address.values())
    recommended = {
        address: set(group.token_address)
        for address, group in predictions.groupby("address")
    }
    for address, seen_tokens in seen_by_address.items():
        assert recommended.setdefault(address, set()) <= all_tokens - seen_tokens
        assert len(recommended[address]) == min(5, len(all_tokens - seen_tokens))
    assert sorted(zip(predictions.address, predictions.position)) == sorted(
        (address, n + 1)
        for address in seen_by_address
        for n in range(len(recommended[address]))
    )
    return recommended


def test_recommendations_are_personalized_and_competitive_with_popularity_baseline(
    spark, medium_data, output
):
    predictions = _train_and_assert_model_reused(
        token_recommendations, spark, medium_data, output
    )
    seen_by_address, held_out_by_address = _load_received_tokens(medium_data)
    recommended = _validate_recommendations(predictions, seen_by_address)

    receiver_counts = Counter(
        token for seen_tokens in seen_by_address.values() for token in seen_tokens
    )
    by_popularity = sorted(
        receiver_counts, key=lambda token: (-receiver_counts[token], token)
    )
    baseline = {
        address: set(
            islice((token for token in by_popularity if token not in seen_tokens), 5)
        )
        for address, seen_tokens in seen_by_address.items()
    }
    hits, baseline_hits = (
        sum(
            bool(top_tokens[address] & held_out_by_address[address])
            for address in seen_by_address
        )
        for top_tokens in (recommended, baseline)
    )
    assert hits >= 0.9 * baseline_hits
    assert (
        sum(recommended[address] != baseline[address] for address in seen_by_address)
        > len(seen_by_address) / 4
    )
    assert _read_model_report(output) == [(hits, baseline_hits)]


def test_recommends_remaining_tokens_when_most_are_already_seen(large_spark, odd_data):
    predictions = token_recommendations(large_spark, odd_data).toArrow().to_pandas()
    _validate_recommendations(predictions, _load_received_tokens(odd_data)[0])


def test_spike_scores_higher_than_consistently_large_flow(spark, make_data, output):
    days = [f"2019-03-{day:02}" for day in range(1, 29)]
    baseline = [
        transaction(sender, None, coins * 10**18, day)
        for sender, coins in [("whale", 5000), *((f"a{n}", 1) for n in range(20))]
        for day in days
    ]
    edge_cases = [
        transaction("a1", "a1", None, days[0]),
        transaction(None, None, 1, days[0]),
    ]
    spike = transaction("a0", None, 500 * 10**18, days[9])
    data_dir = make_data(native_transactions=[*baseline, *edge_cases, spike])
    scored_rows = (
        address_anomaly_scores(spark, data_dir, output_dir=output)
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in scored_rows] == list(range(1, len(baseline) + 1))
    top = scored_rows[0]
    assert (top.address, str(top.block_date), top.unusual_flow) == (
        "a0",
        days[9],
        "coins_out",
    )

    payments = [
        transaction(sender, None, 5000 * 10**18)
        for sender in ("whale", "a5", "stranger")
    ]
    new_data_dir = make_data(native_transactions=payments)
    rescored_df = address_anomaly_scores(
        spark, new_data_dir, reuse_model=True, output_dir=output
    )
    assert dict(rescored_df.select("position", "address").collect()) == {
        1: "a5",
        2: "stranger",
        3: "whale",
    }


def test_anomaly_scores_match_leave_one_out_reference(large_spark, odd_data):
    daily_scores = address_anomaly_scores(large_spark, odd_data).toArrow().to_pandas()
    log_flows = np.log1p(daily_scores[list(FLOWS)].abs())
    for index, row in daily_scores.iterrows():
        other_days = log_flows[daily_scores.address == row.address].drop(index)
        smoothed_mean = (other_days.sum() + log_flows.mean()) / (len(other_days) + 1)
        sum_of_squares = ((other_days - other_days.mean()) ** 2).sum()
        variance = (sum_of_squares + 4 * log_flows.var(ddof=0)) / (
            len(other_days) + 4
        ) + 0.05
        z_scores = (log_flows.loc[index] - smoothed_mean).clip(lower=0) / np.sqrt(
            variance
        )
        assert row.score == pytest.approx(np.linalg.norm(z_scores), abs=1e-4)
    assert daily_scores.sort_values("position").score.is_monotonic_decreasing


@pytest.mark.parametrize(
    "job",
    [
        token_standard_classifier,
        address_segments,
        address_return_prediction,
        token_recommendations,
        address_anomaly_scores,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []


def test_classifier_merges_selectors_across_duplicate_contract_rows(spark, make_data):
    common_selectors = ["a", "b", "c"]
    contracts = [
        make_contract(f"{n}f", fungible=True, selectors=common_selectors)
        for n in range(9)
    ]
    contracts += [
        make_contract(f"{n}e", nft=True, selectors=[*common_selectors, "own"])
        for n in range(5)
    ]
    contracts += [
        make_contract("twice", selectors=common_selectors),
        make_contract("twice", selectors=["own"]),
    ]
    classified_df = token_standard_classifier(spark, make_data(contracts=contracts))
    assert classified_df.where("address = 'twice'").first().predicted == "nft"


def test_return_model_training_includes_earliest_weeks(spark, make_data):
    def predict_probability(second_payment_date: str) -> float:
        days = ("2019-02-11", second_payment_date)
        transactions = [
            transaction(f"old{n}", None, 1, day) for n in range(30) for day in days
        ]
        data_dir = make_data(
            native_transactions=[
                *transactions,
                transaction("new", None, 1, "2019-04-08"),
            ]
        )
        return (
            address_return_prediction(spark, data_dir)
            .where("address = 'new'")
            .first()
            .probability
        )

    assert predict_probability("2019-02-18") > 0.5 > predict_probability("2019-02-11")


def test_recommends_related_tokens_and_falls_back_to_popularity_on_cold_start(
    spark, make_data, output
):
    transfers = [
        transfer(f"{category}{token}", None, f"{category}-fan{user}", "1")
        for category, num_users in (("art", 21), ("game", 28))
        for user in range(num_users)
        for token in range(7)
        if token != user % 7
    ]
    recommendations_df = token_recommendations(
        spark, make_data(token_transfers=transfers), tastes=2, output_dir=output
    )
    assert (
        recommendations_df.where("address = 'art-fan3' AND position = 1")
        .first()
        .token_address
        == "art3"
    )

    new_data_dir = make_data(
        token_transfers=[transfer("unheard of", None, "newcomer", "1")]
    )
    cold_start_df = token_recommendations(
        spark, new_data_dir, reuse_model=True, output_dir=output
    )
    assert sorted_rows(cold_start_df) == [
        ("newcomer", n + 1, f"game{n}") for n in range(5)
    ]
