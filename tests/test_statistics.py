"""Test the statistical reports against brute-force, row-level reference implementations."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from tests.builders import contact, make_dataframe, sale
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from touchtally.definitions import expand_sql
from touchtally.models import (
    bootstrap,
    fixed_effects,
    matrices,
    portfolio,
    queries,
    removal_effect,
    response_curve,
)
from touchtally.period import ANALYSIS_DATE
from touchtally.sources.tables import recent_deployments

CONTACTS_SQL = expand_sql("""
    SELECT client_id, campaign_id, channel, contacts_last_30d AS frequency,
        (response_flag IS NOT DISTINCT FROM 1)::INTEGER AS responded,
        (conversion_flag IS NOT DISTINCT FROM 1)::INTEGER AS converted
    FROM {{recent_frequencies}}
    WHERE client_id IS NOT NULL
    ORDER BY client_id, deployment_date, converted, channel
""")


@pytest.fixture(scope="module")
def contacts(messy_dir):
    return run_sql(CONTACTS_SQL, messy_dir).to_pandas()


def _conversion_probability(transitions, removed_channel=None):
    probabilities = defaultdict(float, won=1.0)
    for _ in range(500):
        for state, targets in transitions.items():
            if state != removed_channel:
                probabilities[state] = (
                    sum(
                        count * probabilities[target]
                        for target, count in targets.items()
                    )
                    / targets.total()
                )
    return probabilities["start"]


def test_removal_effects_match_iterative_markov_chain_solution(
    spark, messy_dir, contacts
):
    transitions = defaultdict(Counter)
    journeys_pdf = contacts.dropna(subset="channel")
    for _, history_pdf in journeys_pdf.groupby("client_id"):
        state = "start"
        for row in history_pdf.itertuples():
            transitions[state][row.channel] += 1
            transitions[row.channel]["won"] += row.converted
            state = "start" if row.converted else row.channel
        transitions[state]["lost"] += state != "start"
    channels = sorted(set(journeys_pdf.channel))
    expected_effects = np.array(
        [
            1
            - _conversion_probability(transitions, name)
            / _conversion_probability(transitions)
            for name in channels
        ]
    )

    actual_channels, actual_effects, attributions = zip(
        *collect_sorted_rows(queries.channel_removal_attribution(spark, messy_dir)),
        strict=True,
    )
    assert list(actual_channels) == channels and actual_effects == pytest.approx(
        expected_effects, abs=1e-9
    )
    assert attributions == pytest.approx(
        journeys_pdf.converted.sum() * expected_effects / expected_effects.sum()
    )


def test_removal_effect_is_null_without_conversions(spark):
    assert collect_sorted_rows(
        removal_effect.channel_removal_attribution(make_dataframe(spark, [contact()]))
    ) == [("EMAIL", None, None)]


def test_removal_effects_scale_to_two_thousand_channels(spark):
    rows = [contact(str(i), 0, channel=f"first{i}") for i in range(1000)]
    rows += [sale(str(i), 1, channel=f"last{i}") for i in range(1000)]
    actual_pdf = removal_effect.channel_removal_attribution(
        make_dataframe(spark, rows)
    ).toPandas()
    assert actual_pdf.channel.nunique() == len(actual_pdf) == 2000
    assert np.allclose(actual_pdf.removal_effect, 0.001) and np.allclose(
        actual_pdf.attributed_conversions, 0.5
    )


def test_adjusted_effect_scales_to_five_thousand_campaigns(spark):
    def make_client_history(i):
        ids = {"client": f"c{i}", "campaign_id": f"m{i}"}
        return [
            contact(on=0, **ids),
            contact(on=1, response_flag=int(i % 4 == 0), **ids),
        ]

    df = make_dataframe(
        spark, [row for i in range(5000) for row in make_client_history(i)]
    )
    assert collect_sorted_rows(fixed_effects.frequency_effect_adjusted(df)) == [
        (1, 5000, 0.25, pytest.approx(0.25))
    ]


@pytest.mark.parametrize("direct_unknowns", [matrices.DIRECT_UNKNOWNS, 8])
def test_adjusted_effects_match_dummy_variable_regression(
    spark, messy_dir, contacts, monkeypatch, direct_unknowns
):
    monkeypatch.setattr(matrices, "DIRECT_UNKNOWNS", direct_unknowns)
    capped_frequency = contacts.frequency.clip(upper=5)
    control_dummies = [
        pd.get_dummies(contacts[column], dummy_na=True)
        for column in ("client_id", "campaign_id")
    ]
    design_matrix = np.hstack(
        [pd.get_dummies(capped_frequency, drop_first=True), *control_dummies]
    ).astype(float)
    effects = np.linalg.lstsq(design_matrix, contacts.responded, rcond=None)[0]
    groups = contacts.responded.groupby(capped_frequency)

    actual = collect_sorted_rows(queries.frequency_effect_adjusted(spark, messy_dir))
    expected = [
        (n, groups.size()[n], groups.mean()[n] - groups.mean()[0], effects[n - 1])
        for n in range(1, 6)
    ]
    assert np.array(actual) == pytest.approx(np.array(expected), abs=1e-9)


def test_penalised_loss_gradient_is_zero_for_fitted_curves(spark, messy_dir, contacts):
    curves_pdf = (
        queries.frequency_response_curve(spark, messy_dir)
        .toPandas()
        .fillna({"channel": "?"})
    )
    by_channel = contacts.fillna({"channel": "?"}).groupby("channel")
    assert set(curves_pdf.channel) == {
        channel for channel, channel_pdf in by_channel if len(channel_pdf) >= 100
    }
    for channel, curve_pdf in curves_pdf.sort_values("contacts_last_30d").groupby(
        "channel"
    ):
        channel_pdf, rates = (
            by_channel.get_group(channel),
            curve_pdf.fitted_response_rate.to_numpy(),
        )
        x = channel_pdf.frequency.clip(upper=10).to_numpy()
        assert list(curve_pdf.deployments) == list(np.bincount(x, minlength=11))
        coefficients = np.polyfit(range(11), np.log(rates / (1 - rates)), 2)
        assert np.vander(x, 3).T @ (
            rates[x] - channel_pdf.responded
        ) + coefficients == pytest.approx(0, abs=1e-7)


@pytest.mark.parametrize("rate", [0.0, 0.2, 1.0])
def test_curve_converges_with_large_counts_and_extreme_rates(rate):
    contact_counts = np.full(11, 10**11)
    assert response_curve.fit_curve(
        contact_counts, contact_counts * rate
    ) == pytest.approx(rate, abs=1e-8)


def test_bootstrap_matches_clustered_standard_error(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    totals_pdf = (
        run_sql(CONTACTS_SQL, data_dir)
        .to_pandas()
        .groupby(["frequency", "client_id"])
        .converted.agg(["size", "sum"])
    )
    checked_count = 0
    for (
        frequency,
        row_count,
        rate,
        std_error,
        ci_low,
        ci_high,
    ) in queries.frequency_rate_bootstrap(spark, data_dir).collect():
        cluster_sizes, conversions = totals_pdf.loc[frequency].to_numpy().T
        assert (row_count, rate) == (
            cluster_sizes.sum(),
            conversions.sum() / row_count,
        ) and 0 <= ci_low <= ci_high <= 1
        if (
            np.count_nonzero(conversions) >= 30
            and cluster_sizes.max() <= row_count / 20
        ):
            expected_se = np.linalg.norm(conversions - rate * cluster_sizes) / row_count
            assert std_error == pytest.approx(expected_se, rel=0.25)
            assert (ci_low, ci_high) == pytest.approx(
                (rate - 1.96 * expected_se, rate + 1.96 * expected_se), abs=expected_se
            )
            checked_count += 1
    assert checked_count >= 4


def test_bootstrap_does_not_depend_on_partitioning(spark, messy_dir):
    df = recent_deployments(spark, messy_dir, ANALYSIS_DATE)
    assert_same_rows(
        bootstrap.frequency_rate_bootstrap(df),
        bootstrap.frequency_rate_bootstrap(df.repartition(5)),
    )


def test_portfolio_matches_greedy_set_cover_and_stops_at_full_coverage(
    spark, messy_dir, contacts
):
    audiences = (
        contacts[contacts.responded == 1]
        .groupby("campaign_id")
        .client_id.agg(set)
        .to_dict()
    )
    all_responders, covered, expected = set.union(*audiences.values()), set(), []
    while covered != all_responders:
        best_campaign = max(
            sorted(audiences), key=lambda campaign: len(audiences[campaign] - covered)
        )
        newly_covered, covered = (
            audiences[best_campaign] - covered,
            audiences[best_campaign] | covered,
        )
        expected.append(
            (
                len(expected) + 1,
                best_campaign,
                len(newly_covered),
                len(covered),
                100 * len(covered) / len(all_responders),
            )
        )
    deployments_df = recent_deployments(spark, messy_dir, ANALYSIS_DATE)
    assert (
        collect_sorted_rows(portfolio.campaign_portfolio(deployments_df, size=100))
        == expected
    )


def test_bootstrap_matches_client_level_resampling(spark):
    outcomes = [[1] * 8] * 10 + [[0] * 8] * 30 + [[1] + [None] * 7] * 20
    rows = [
        contact(str(client), conversion_flag=flag)
        for client, flags in enumerate(outcomes)
        for flag in flags
    ]
    (actual,) = bootstrap.frequency_rate_bootstrap(
        make_dataframe(spark, [*rows, contact(None)])
    ).collect()
    client_rates = [flags.count(1) / 8 for flags in outcomes]
    resampled_rates = (
        np.random.default_rng(0)
        .choice(client_rates, (5000, len(outcomes)))
        .mean(axis=1)
    )
    assert actual.std_error == pytest.approx(resampled_rates.std(), rel=0.1)
    assert (actual.ci_low, actual.ci_high) == pytest.approx(
        np.percentile(resampled_rates, [2.5, 97.5]), abs=0.015
    )
