"""Named report queries over a data directory, covering the 18 months up to ``as_of``.

Each function is a thin wrapper that passes tables to an operator. See the operator for report details.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from touchtally.operators import (
    attribution,
    audience,
    campaigns,
    engagement,
    fatigue,
    frequency,
    lifetime,
    monitoring,
    offers,
    partitions,
    pressure,
    quality,
    reconciliation,
    summary,
    timeline,
    trends,
    trials,
)
from touchtally.period import ANALYSIS_DATE, LOOKBACK_MONTHS, Period, add_months
from touchtally.sources.csv_export import parse_data_lines
from touchtally.sources.tables import read_table, recent_deployments
from touchtally.storage.sinks import publish_view, overwrite_folder
from touchtally.storage.workspace import resolve_output_path


def _read_recent_deployments(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    return Period.days_to(as_of).select(read_table(spark, data_dir, "deployments"))


def _read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return offers.filter_by_feed(read_table(spark, data_dir, "offer_partitions"), feed)


def _write_report(
    report: DataFrame, output_dir: str | None, name: str, single_file: bool
) -> DataFrame:
    return overwrite_folder(
        report, resolve_output_path(report.sparkSession, output_dir, name), single_file
    )


# Reports published as views, and the summary reports derived from them.


def contact_frequency(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Publish each contact's gap, sequence number and count of other contacts in the last 30, 60 and 90 days."""
    report = timeline.contact_frequency(recent_deployments(spark, data_dir, as_of))
    return publish_view(report, "contact_frequency")


def campaign_performance(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Publish volume, reach, rates, revenue and days to action per campaign, channel and offer type."""
    report = campaigns.campaign_performance(recent_deployments(spark, data_dir, as_of))
    return publish_view(report, "campaign_performance")


def frequency_impact(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Publish response, conversion and revenue metrics by the number of contacts in the last 30 days."""
    report = frequency.frequency_impact(recent_deployments(spark, data_dir, as_of))
    return publish_view(report, "frequency_impact")


def client_engagement(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Publish each client's totals, engagement score and value segment."""
    report = engagement.client_engagement(
        recent_deployments(spark, data_dir, as_of), as_of
    )
    return publish_view(report, "client_engagement")


def optimal_frequency(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Publish conversion lift and revenue rank per channel and contact frequency."""
    report = frequency.optimal_frequency(recent_deployments(spark, data_dir, as_of))
    return publish_view(report, "optimal_frequency")


def monthly_trends(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Publish monthly volume, reach, rates, revenue and growth per channel."""
    return publish_view(
        trends.monthly_trends(recent_deployments(spark, data_dir, as_of)),
        "monthly_trends",
    )


def executive_summary(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Return a single row of summary metrics."""
    return summary.executive_summary(recent_deployments(spark, data_dir, as_of))


def top_campaigns(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Return the top ten campaign groups by conversion rate among those with at least 1000 deployments."""
    return campaigns.top_campaigns(
        campaigns.campaign_performance(recent_deployments(spark, data_dir, as_of))
    )


def frequency_recommendation(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Return the contact frequency with the highest mean revenue for each channel."""
    frequencies = frequency.optimal_frequency(
        recent_deployments(spark, data_dir, as_of)
    )
    return frequency.frequency_recommendation(frequencies)


# Unrounded report variants. These use a 548-day lookback and write their tables under ``output_dir``.


def campaign_performance_raw(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ANALYSIS_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write unrounded performance metrics per campaign, channel and offer type."""
    report = campaigns.campaign_performance_raw(
        _read_recent_deployments(spark, data_dir, as_of)
    )
    return _write_report(report, output_dir, "campaign_performance", single_file=True)


def frequency_impact_raw(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ANALYSIS_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write unrounded rates and revenue per 30-day frequency, with no minimum sample size."""
    aggregates = frequency.channel_frequencies(
        _read_recent_deployments(spark, data_dir, as_of)
    )
    return _write_report(
        frequency.frequency_impact_raw(aggregates),
        output_dir,
        "frequency_impact",
        single_file=True,
    )


def client_engagement_raw(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ANALYSIS_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each client's unrounded totals, rates and uncapped score."""
    report = engagement.client_engagement_raw(
        _read_recent_deployments(spark, data_dir, as_of), as_of
    )
    return _write_report(report, output_dir, "client_engagement", single_file=False)


def optimal_frequency_raw(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ANALYSIS_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write unrounded rates and revenue per channel and 30-day frequency."""
    aggregates = frequency.channel_frequencies(
        _read_recent_deployments(spark, data_dir, as_of)
    )
    return _write_report(
        frequency.optimal_frequency_raw(aggregates),
        output_dir,
        "optimal_frequency",
        single_file=True,
    )


def monthly_trends_raw(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ANALYSIS_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write unrounded monthly metrics per channel."""
    report = trends.monthly_trends_raw(_read_recent_deployments(spark, data_dir, as_of))
    return _write_report(report, output_dir, "monthly_trends", single_file=True)


def executive_summary_raw(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Return a single row of unrounded summary metrics."""
    return summary.executive_summary_raw(
        _read_recent_deployments(spark, data_dir, as_of)
    )


def top_campaigns_raw(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Return the top five campaign groups by conversion rate, with no minimum sample size."""
    performance = campaigns.campaign_performance_raw(
        _read_recent_deployments(spark, data_dir, as_of)
    )
    return campaigns.top_campaigns_raw(performance)


def top_frequencies_raw(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Return the top ten channel-frequency pairs by mean revenue."""
    aggregates = frequency.channel_frequencies(
        _read_recent_deployments(spark, data_dir, as_of)
    )
    return frequency.top_frequencies_raw(frequency.optimal_frequency_raw(aggregates))


# Detailed contact frequency analysis.


def contact_pattern_distribution(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Count deployments and clients by the number of contacts in the last 30, 60 and 90 days."""
    return pressure.contact_pattern_distribution(
        recent_deployments(spark, data_dir, as_of)
    )


def frequency_impact_by_segment(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Measure the effect of 30-, 60- and 90-day frequency in each marketing segment."""
    return frequency.frequency_impact_by_segment(
        recent_deployments(spark, data_dir, as_of)
    )


def frequency_lift_significance(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Test whether each frequency's conversion rate differs significantly from the channel baseline."""
    return frequency.frequency_lift_significance(
        recent_deployments(spark, data_dir, as_of)
    )


def frequency_backtest(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Backtest the best frequency from the first twelve months against the last six."""
    return frequency.frequency_backtest(
        recent_deployments(spark, data_dir, as_of), add_months(as_of, -6)
    )


def contacts_above_recommendation(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Count contacts sent above the recommended frequency, per campaign and channel."""
    return frequency.contacts_above_recommendation(
        recent_deployments(spark, data_dir, as_of)
    )


def contact_gap_response(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Return response and conversion metrics by weeks since the previous contact."""
    return fatigue.contact_gap_response(recent_deployments(spark, data_dir, as_of))


def contact_sequence_fatigue(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Return response metrics for each successive exposure to a campaign."""
    return fatigue.contact_sequence_fatigue(recent_deployments(spark, data_dir, as_of))


def over_contact_episodes(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Find periods in which a client had ten or more contacts in 90 days."""
    return pressure.over_contact_episodes(
        recent_deployments(spark, data_dir, as_of), as_of
    )


def frequency_cap_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all past and scheduled deployments against a cap of three contacts per 30 days."""
    return pressure.frequency_cap_suppression(
        read_table(spark, data_dir, "deployments")
    )


def frequency_cap_scenarios(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Estimate contacts saved and revenue at risk under frequency caps of two, three, four and six."""
    return pressure.frequency_cap_scenarios(recent_deployments(spark, data_dir, as_of))


def opt_outs_by_frequency(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Compare opt-outs with conversions per channel and 30-day frequency."""
    events = read_table(spark, data_dir, "outcome_events")
    return fatigue.opt_outs_by_frequency(
        recent_deployments(spark, data_dir, as_of), events
    )


# Campaigns and audiences.


def rolling_reach(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Count distinct clients contacted in the last 30 days, per channel and day."""
    return audience.rolling_reach(
        read_table(spark, data_dir, "deployments"), Period.months_to(as_of)
    )


def campaign_audience_overlap(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Find campaigns with overlapping audiences."""
    return audience.campaign_audience_overlap(
        recent_deployments(spark, data_dir, as_of)
    )


def campaign_rollup(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Compute all subtotals over campaign, channel and offer type, with exact reach."""
    return campaigns.campaign_rollup(recent_deployments(spark, data_dir, as_of))


def creative_performance(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Compare each creative's response rate with the rest of its campaign."""
    return campaigns.creative_performance(recent_deployments(spark, data_dir, as_of))


def time_to_action_percentiles(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Compute percentiles of time to response and conversion, per channel and offer type."""
    return campaigns.time_to_action_percentiles(
        recent_deployments(spark, data_dir, as_of)
    )


def conversion_attribution(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution per channel."""
    return attribution.conversion_attribution(
        recent_deployments(spark, data_dir, as_of)
    )


def conversion_paths(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Aggregate conversions and revenue by the sequence of channels that led to them."""
    return attribution.conversion_paths(recent_deployments(spark, data_dir, as_of))


def campaign_reach_build(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Count the clients each campaign has reached once, twice and three times as of each week."""
    return audience.campaign_reach_build(recent_deployments(spark, data_dir, as_of))


def campaign_conversion_index(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Compare each campaign's actual conversions with those expected for its audience."""
    return campaigns.campaign_conversion_index(
        recent_deployments(spark, data_dir, as_of)
    )


def projected_conversions(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Project final monthly conversions per channel, adjusting for conversion lag."""
    return trends.projected_conversions(
        recent_deployments(spark, data_dir, as_of), as_of
    )


# Clients.


def client_segment_summary(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Summarize size, contacts and revenue for the five engagement segments."""
    return engagement.client_segment_summary(recent_deployments(spark, data_dir, as_of))


def client_segment_migration(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Return segment transitions from the first nine months to the last nine."""
    second_half_start = add_months(as_of, -LOOKBACK_MONTHS // 2)
    return engagement.client_segment_migration(
        recent_deployments(spark, data_dir, as_of), second_half_start
    )


def engagement_deciles(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Rank all clients by engagement and split them into deciles."""
    return engagement.engagement_deciles(recent_deployments(spark, data_dir, as_of))


def cohort_lifetime_value(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Compute cumulative revenue per client by month of first contact."""
    return lifetime.cohort_lifetime_value(
        recent_deployments(spark, data_dir, as_of), as_of
    )


def first_conversion_survival(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Compute the share of clients still unconverted by days since their first contact."""
    return lifetime.first_conversion_survival(
        recent_deployments(spark, data_dir, as_of), as_of
    )


def control_group(
    spark: SparkSession,
    data_dir: str,
    as_of: date = ANALYSIS_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Write this month's holdout group, a balanced 5% sample of clients to exclude from contact."""
    clients = engagement.control_group(
        recent_deployments(spark, data_dir, as_of), experiment=f"{as_of:%Y-%m}"
    )
    return _write_report(clients, output_dir, "control_group", single_file=False)


# Offer feeds.


def partition_key_changes(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Report the client-offer keys retained, added or removed since the day before ``as_of``."""
    offer_partitions = read_table(spark, data_dir, "offer_partitions")
    return partitions.partition_key_changes(
        offer_partitions, as_of, as_of - timedelta(1)
    )


def partition_overlap_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed's daily loads as snapshot or append."""
    return partitions.partition_overlap_history(
        read_table(spark, data_dir, "offer_partitions")
    )


def offer_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the eligibility snapshots as intervals of unchanged status."""
    history = offers.offer_status_history(
        _read_feed(spark, data_dir, offers.ELIGIBILITY)
    )
    return _write_report(history, output_dir, "offer_status_history", single_file=False)


def offer_status_at_contact(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Return each contact with its offer status from the eligibility feed as of the contact date."""
    deployments = read_table(spark, data_dir, "deployments")
    snapshots = _read_feed(spark, data_dir, offers.ELIGIBILITY)
    return offers.offer_status_at_contact(
        deployments, snapshots, Period.months_to(as_of)
    )


def treatment_window_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each offer's treatments with a response or conversion within the treatment window."""
    events = read_table(spark, data_dir, "outcome_events")
    return offers.treatment_window_outcomes(
        _read_feed(spark, data_dir, offers.TREATMENTS), events
    )


def offer_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize offer status transitions and how long they take."""
    history = offers.offer_status_history(
        _read_feed(spark, data_dir, offers.ELIGIBILITY)
    )
    return offers.offer_status_transitions(history)


def suppression_breaches(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Count contacts sent while the client was on the suppression list, per campaign."""
    deployments = read_table(spark, data_dir, "deployments")
    suppressions = _read_feed(spark, data_dir, offers.SUPPRESSION)
    return offers.suppression_breaches(
        deployments, suppressions, Period.months_to(as_of)
    )


# Trials.


def trial_incremental_return(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Estimate incremental conversions and revenue per contact from the trials, net of next period's cost."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("contact_trials", "deployments", "channel_capacity")
    ]
    return trials.trial_incremental_return(*tables, period_start=as_of + timedelta(1))


# Monitoring.


def volume_anomalies(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Compare each channel's daily volume with the same weekday over the last eight weeks."""
    return monitoring.volume_anomalies(
        read_table(spark, data_dir, "deployments"), Period.months_to(as_of)
    )


def contact_mix_drift(
    spark: SparkSession, data_dir: str, as_of: date = ANALYSIS_DATE
) -> DataFrame:
    """Measure month-over-month drift in the distribution of channels, segments and offer types."""
    return monitoring.contact_mix_drift(recent_deployments(spark, data_dir, as_of))


def outcome_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the outcome feed's delivery latency in hours, per month and event type."""
    return monitoring.outcome_feed_delays(read_table(spark, data_dir, "outcome_events"))


# Data quality checks over full tables.


def dq_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each column of the deployments table."""
    return quality.null_profile(read_table(spark, data_dir, "deployments"))


def dq_duplicate_tactics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate deployment ids."""
    return quality.duplicate_tactics(read_table(spark, data_dir, "deployments"))


def dq_flag_date_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the validation rules for outcome flags, dates and revenue."""
    return quality.flag_date_rules(read_table(spark, data_dir, "deployments"))


def dq_campaign_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deployments that are inconsistent with the campaign calendar."""
    deployments = read_table(spark, data_dir, "deployments")
    return quality.campaign_calendar(
        deployments, read_table(spark, data_dir, "campaigns")
    )


def outcome_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile outcomes between the deployments table and the outcome feed."""
    deployments = read_table(spark, data_dir, "deployments")
    return reconciliation.outcome_reconciliation(
        deployments, read_table(spark, data_dir, "outcome_events")
    )


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export file's matching, changed and new rows relative to the deployments table."""
    exported = parse_data_lines(read_table(spark, data_dir, "deployment_lines"))
    return reconciliation.export_reconciliation(
        exported, read_table(spark, data_dir, "deployments")
    )
