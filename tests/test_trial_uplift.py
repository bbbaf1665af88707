"""Tests that the uplift model trained on randomised trials identifies clients with negative uplift."""

import json
from itertools import count, product

import pytest
from pyspark.sql.functions import lit, unix_date

from tests.builders import contact, day, make_dataframe, sale
from tests.comparison import assert_same_rows, run_sql
from touchtally.definitions import expand_sql
from touchtally.models import queries, trial_uplift
from touchtally.scale.bounded import create_local_dataframe


def test_recovers_simulated_effects_and_ignores_immature_trials(spark, tmp_path):
    # Conversions per ten clients, by segment and trial arm.
    conversions_per_ten = {
        "keen": {"sent": 4, "withheld": 1},
        "weary": {"sent": 1, "withheld": 3},
    }
    history, trials, assignment_ids = [], [], count()
    for segment, arm, wave_day, i in product(
        conversions_per_ten, ("sent", "withheld"), (50, 100, 190), range(1000)
    ):
        client_id = f"{segment}-{arm}-{wave_day}-{i}"
        converted = wave_day < 190 and i % 10 < conversions_per_ten[segment][arm]
        history.append(contact(client_id, segment=segment))
        trial = {
            "assignment_id": next(assignment_ids),
            "client_id": client_id,
            "assigned_date": day(wave_day),
            "channel": "EMAIL",
        }
        trials.append(trial | {"arm": arm, "conversion_flag": int(converted)})

    assignments_df = make_dataframe(spark, trials + trials[:1] * 5000, "contact_trials")
    estimates = trial_uplift.trial_contact_uplift(
        assignments_df, make_dataframe(spark, history), day(200), str(tmp_path)
    ).collect()
    assert len(estimates) == len(history)
    for row in estimates:
        has_negative_uplift = row.client_id.startswith("weary")
        assert row.leave_alone == has_negative_uplift and row.uplift == pytest.approx(
            -0.2 if has_negative_uplift else 0.3, abs=0.02
        )
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics["leave_alone"]["trials"] == 2000 and metrics["leave_alone"][
        "observed_lift"
    ] == pytest.approx(-0.2)


def test_features_do_not_leak_same_day_or_future_data(spark):
    history = [
        sale("a", 0, segment="old"),
        contact("a", 69),
        contact("a", 70, segment="new"),
    ]
    future_sales = [
        sale("a", 99, after=5),
        sale("a", 100, segment="later"),
        sale("a", 101),
    ]
    observations_df = create_local_dataframe(
        spark, [("a", "SMS")], "client_id string, channel string"
    )
    observations_df = observations_df.withColumn("day", unix_date(lit(day(100))))
    (row,) = trial_uplift.with_client_features(
        observations_df, make_dataframe(spark, history + future_sales)
    ).collect()
    assert (row.segment, row.pressure) == ("new", 2)
    assert trial_uplift.with_client_features(
        observations_df, make_dataframe(spark, [*history, contact("a", 99)])
    ).collect() == [row]


def test_predicted_lift_matches_observed_lift_on_last_sample_wave(
    spark, data_root, tmp_path
):
    queries.trial_contact_uplift(
        spark, str(data_root / "sf0.1"), output_dir=str(tmp_path)
    )
    metrics = json.loads((tmp_path / "trial_uplift" / "quality.json").read_text())
    assert (
        metrics["leave_alone"]["observed_lift"] < -0.05
        and metrics["contact"]["observed_lift"] > 0.05
    )
    assert all(
        group["predicted_lift"] == pytest.approx(group["observed_lift"], abs=0.03)
        for group in metrics.values()
    )


def test_estimates_uplift_for_every_client_in_messy_data(spark, messy_dir, as_if_large):
    estimates_df = queries.trial_contact_uplift(spark, messy_dir).filter(
        "uplift BETWEEN -1 AND 1"
    )
    expected_clients = run_sql(
        expand_sql("SELECT DISTINCT client_id FROM {{known_client_deployments}}"),
        messy_dir,
    )
    assert_same_rows(estimates_df.select("client_id"), expected_clients)
