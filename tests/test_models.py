"""Tests that models beat naive baselines on held-out data, avoid label leakage and handle empty training sets."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from crm_lake.models.deals import (
    WIN_MODEL,
    deal_amount_estimates,
    build_deal_features,
    deal_win_scores,
    score_wins,
)
from crm_lake.models.run_volumes import run_volume_anomalies
from crm_lake.models.tickets import PRIORITIES, ticket_priority_predictions
from crm_lake.models.training import load_model
from crm_lake.sources.catalog import MODELS
from crm_lake.sources.lake import Lake, read_history
from tests.support import (
    make_timestamp,
    make_commit,
    rows,
    make_run,
    make_history_row,
    write_tables,
)


def get_reported_score(spark, lake_dir: str) -> float:
    [(score,)] = rows(Lake(spark, lake_dir)[MODELS].read(), "score")
    return score


def test_win_model_meets_auc_threshold_and_reproduces_scores_after_reload(
    spark, large_sample_dir, lake_dir
):
    scored_df = deal_win_scores(spark, large_sample_dir, lake_dir)
    test_rows = rows(
        scored_df.filter("split_name = 'test'"), "label", "win_probability"
    )
    won_scores, lost_scores = (
        np.array([score for label, score in test_rows if label == target])
        for target in (1, 0)
    )
    auc = np.mean(np.sign(won_scores[:, None] - lost_scores)) / 2 + 0.5
    assert auc >= 0.66 and get_reported_score(spark, lake_dir) == pytest.approx(auc)

    rescored_df = score_wins(
        load_model(Lake(spark, lake_dir), WIN_MODEL),
        build_deal_features(read_history(spark, large_sample_dir)),
    )
    score_columns = ["tenant_id", "deal_id", "win_probability"]
    assert rows(rescored_df, *score_columns) == rows(scored_df, *score_columns)


def test_amount_estimates_beat_geometric_mean_baseline(
    spark, large_sample_dir, lake_dir
):
    deals = rows(
        deal_amount_estimates(spark, large_sample_dir, lake_dir),
        "split_name",
        "amount",
        "estimate",
    )
    log_baseline = np.mean(
        [math.log(amount) for split, amount, _ in deals if split == "train"]
    )
    log_amounts, log_estimates = np.log(
        [row[1:] for row in deals if row[0] == "test"]
    ).T
    log_mae = np.abs(log_estimates - log_amounts).mean()
    assert log_mae <= 0.85 * np.abs(
        log_baseline - log_amounts
    ).mean() and get_reported_score(spark, lake_dir) == pytest.approx(log_mae)


def test_priority_predictions_beat_majority_class_baseline(
    spark, large_sample_dir, lake_dir
):
    predictions_df = ticket_priority_predictions(spark, large_sample_dir, lake_dir)
    test_rows = rows(predictions_df.filter("split_name = 'test'"), "label", "predicted")
    accuracy = np.mean([label == prediction for label, prediction in test_rows])
    baseline_accuracy = max(Counter(label for label, _ in test_rows).values()) / len(
        test_rows
    )
    assert accuracy >= baseline_accuracy + 0.2 and get_reported_score(
        spark, lake_dir
    ) == pytest.approx(accuracy)


def make_synthetic_history(swap_test_labels: bool) -> list[dict]:
    rng, history = Random(2), []
    for record_id in range(300):
        category = rng.randrange(2)
        is_noisy = rng.random() < 0.1
        label = category ^ is_noisy ^ (swap_test_labels and record_id % 10 < 2)
        deal = {
            "dealtype": "ab"[category],
            "amount": "10",
            "dealstage": ("closed_lost", "closed_won")[label],
        }
        # Put the predictive token at the end of a long text, randomly in lowercase or uppercase.
        text = "filler " * 500 + rng.choice([str.lower, str.upper])(
            ("idea", "outage")[category]
        )
        ticket = {"content": text, "hs_ticket_priority": ("low", "HIGH")[label]}
        history += [
            make_history_row("deals", str(record_id), deal),
            make_history_row("tickets", str(record_id), ticket),
        ]
    return history


@pytest.mark.parametrize("job", [deal_win_scores, ticket_priority_predictions])
def test_held_out_labels_do_not_affect_predictions(spark, tmp_path, job):
    original_rows, swapped_rows = (
        rows(
            job(
                spark,
                write_tables(
                    tmp_path / str(swap), record_history=make_synthetic_history(swap)
                ),
            ).drop("label")
        )
        for swap in (False, True)
    )
    assert (
        original_rows == swapped_rows
        and len({prediction for *_, prediction in original_rows}) == 2
    )


@pytest.mark.parametrize(
    ("job", "is_valid"),
    [
        (deal_win_scores, lambda probability: 0 <= probability <= 1),
        (deal_amount_estimates, lambda estimate: 0 < estimate < math.inf),
        (ticket_priority_predictions, lambda priority: priority in PRIORITIES),
    ],
    ids=["wins", "amounts", "priorities"],
)
def test_predictions_are_valid_with_edge_case_or_empty_training_data(
    spark, tmp_path, awkward_dir, job, is_valid
):
    unlabelled_dir = write_tables(
        tmp_path,
        record_history=[
            make_history_row("deals", "5"),
            make_history_row("tickets", "5"),
        ],
    )
    for data_dir in (awkward_dir, unlabelled_dir):
        predictions = [row[-1] for row in rows(job(spark, data_dir))]
        assert predictions and all(map(is_valid, predictions))


def test_volume_anomaly_detection_accounts_for_run_interval(spark, tmp_path):
    loads = [(day, 100 + day % 7, "usual") for day in range(1, 12)]
    loads = [
        (0, 9000, "first_load"),
        *loads,
        (12, 900, "too_many"),
        (13, 0, "too_few"),
        (22, 900, "usual"),
    ]
    runs = [
        make_run(f"run-{day:02}", "completed", created_at=make_timestamp(days=day))
        for day, *_ in loads
    ]
    commits = [
        make_commit(0, count, more=False, scan_id=f"run-{day:02}")
        for day, count, _ in loads
    ]
    runs += [
        make_run(
            f"young-{day}", "completed", ["owners"], created_at=make_timestamp(days=day)
        )
        for day in (0, 1)
    ]
    result_df = run_volume_anomalies(
        spark, write_tables(tmp_path, scan_runs=runs, page_commits=commits * 2)
    )
    expected = [*(verdict for *_, verdict in loads), "first_load", "too_few_runs"]
    assert [verdict for _, verdict in rows(result_df, "scan_id", "verdict")] == expected


def test_rare_categories_and_tokens_affect_predictions_at_high_cardinality(
    spark, tmp_path
):
    def make_deal(id_prefix: int, deal_type: str, is_won: bool) -> dict:
        return make_history_row(
            "deals",
            f"{id_prefix}5",
            {
                "dealtype": deal_type,
                "dealstage": "closed_won" if is_won else "closed_lost",
            },
        )

    def make_tickets(
        id_prefix: str, count: int, content: str, priority: str | None
    ) -> list[dict]:
        return [
            make_history_row(
                "tickets",
                f"{id_prefix}{n}5",
                {"content": content, "hs_ticket_priority": priority},
            )
            for n in range(count)
        ]

    history = [make_deal(n, f"common {n // 4}", n % 2 == 0) for n in range(2400)]
    history += [make_deal(-1, "rare winner", True), make_deal(-2, "rare loser", False)]
    history += make_tickets(
        "wordy", 20, " ".join(f"w{n}" for n in range(21_000)), "MEDIUM"
    )
    history += make_tickets("plain", 30, "hello", "LOW") + make_tickets(
        "usual", 20, "hello smoke", "HIGH"
    )
    data_dir = write_tables(
        tmp_path,
        record_history=history + make_tickets("rare", 10, "hello fire", "HIGH"),
    )
    win_probabilities = dict(
        rows(deal_win_scores(spark, data_dir), "deal_id", "win_probability")
    )
    assert win_probabilities["-25"] < win_probabilities["05"] < win_probabilities["-15"]
    predictions = dict(
        rows(ticket_priority_predictions(spark, data_dir), "ticket_id", "predicted")
    )
    assert (predictions["plain05"], predictions["rare05"]) == ("LOW", "HIGH")
