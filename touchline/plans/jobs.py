"""Named jobs over a folder of raw tables.

Each job takes a SparkSession and the folder holding ``web_events``,
``ad_spend`` and ``channel_groups`` (Parquet, one folder or file each, named
``<table>.parquet``) and returns the result as a DataFrame; the caller
decides whether to show, count or write it.

Jobs write what they reuse before returning: sessions (read by most models),
whole builds (checks, ``full_build``), loaded raw tables, merged batches and
stream state all go to a fresh folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.metrics import ALL_METRICS, metric_time, query_metrics
from touchline.operators import credit as credit_ops
from touchline.operators import journeys as journey_ops
from touchline.operators import as_of, breaks, customers, patterns, profiling, products, quality, removal, staging, value
from touchline.operators.campaigns import attribution_by_campaign as campaign_attribution
from touchline.operators.cohorts import cohort_retention as retention
from touchline.operators import sessions as session_ops
from touchline.plans.build import CHECK_RESULTS, load_raw_events, load_raw_spend
from touchline.plans.build import build_from_exports as build_tables_from_exports
from touchline.plans.build import full_build as full_build_tables
from touchline.plans.incremental import IncrementalBuild, merge_event_batches
from touchline.plans.models import Models, build_models
from touchline.session import apply_job_conf
from touchline.sources.readers import (
    read_ad_spend,
    read_channel_groups,
    read_web_events,
    spread_small_input,
)
from touchline.sources.tables import read_table, work_root, write_table
from touchline.streaming import carts as stream_carts
from touchline.streaming import jobs as stream_jobs


def raw_path(tables_dir: str, table: str) -> str:
    return posixpath.join(tables_dir.rstrip("/"), f"{table}.parquet")


def read_raw_events(spark: SparkSession, tables_dir: str, delivery_order: bool = True) -> DataFrame:
    path = raw_path(tables_dir, "web_events")
    return spread_small_input(read_web_events(spark, path, "parquet", with_arrival=delivery_order))


def read_raw_spend(spark: SparkSession, tables_dir: str, delivery_order: bool = True) -> DataFrame:
    path = raw_path(tables_dir, "ad_spend")
    return read_ad_spend(spark, path, "parquet", with_arrival=delivery_order)


def open_models(spark: SparkSession, tables_dir: str, delivery_order: bool = True) -> Models:
    """The model DAG over the raw tables in ``tables_dir``.

    Sessions and the channel dimension are written once, on first use, to a fresh
    folder under the session's checkpoint folder (see ``Models.sessions``).

    With ``delivery_order`` (the default) staging keeps the first delivered
    copy of a repeated key; without it, the smallest copy by content.
    """
    apply_job_conf(spark)
    return build_models(
        read_raw_events(spark, tables_dir, delivery_order),
        read_raw_spend(spark, tables_dir, delivery_order),
        read_channel_groups(spark, raw_path(tables_dir, "channel_groups"), "parquet"),
        materialize_root=work_root(spark, "job"),
    )


# Models ---------------------------------------------------------------------


def stage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned events, one row per event key."""
    return open_models(spark, tables_dir).stage_events


def stage_ad_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned spend, one row per (day, channel, campaign)."""
    return open_models(spark, tables_dir).stage_ad_spend


def sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per identified session."""
    return open_models(spark, tables_dir).sessions


def conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchasing sessions, timed at their start."""
    return open_models(spark, tables_dir).conversions


def journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversion paired with each earlier session of its user."""
    return open_models(spark, tables_dir).journeys


def attribution_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credit per conversion, touch and model under all four rules."""
    return open_models(spark, tables_dir).attribution_credit


def credit_first_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit_ops.credit_for_model(open_models(spark, tables_dir).journeys, "first_touch")


def credit_last_touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit_ops.credit_for_model(open_models(spark, tables_dir).journeys, "last_touch")


def credit_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit_ops.credit_for_model(open_models(spark, tables_dir).journeys, "linear")


def credit_position_based(spark: SparkSession, tables_dir: str) -> DataFrame:
    return credit_ops.credit_for_model(open_models(spark, tables_dir).journeys, "position_based")


def revenue_by_channel_and_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per channel under each attribution model, side by side."""
    return credit_ops.revenue_by_channel_and_model(open_models(spark, tables_dir).session_revenue)


def journey_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversions and revenue by journey length."""
    return journey_ops.journey_length_distribution(open_models(spark, tables_dir).sessions)


def data_driven_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per channel by the conversions that would be lost without it."""
    return removal.data_driven_attribution(open_models(spark, tables_dir).sessions)


def attribution_by_campaign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each campaign's spend, sessions and revenue under the four attribution models."""
    m = open_models(spark, tables_dir)
    landings = spark.read.parquet(raw_path(tables_dir, "campaign_landings"))
    return campaign_attribution(m.sessions, m.session_revenue, m.stage_ad_spend, landings)


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returning and buying users and revenue per first-session cohort and week."""
    return retention(open_models(spark, tables_dir).sessions)


def product_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions with each product in the cart, at checkout and bought, and its revenue."""
    raw = open_models(spark, tables_dir).raw_events
    return products.product_performance(staging.stage_events(raw, extra=("items",)))


def abandoned_carts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users whose last cart was not followed by a purchase."""
    raw = open_models(spark, tables_dir).raw_events
    return products.abandoned_carts(staging.stage_events(raw, extra=("items",)))


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder, for operators that read it several times."""
    root = work_root(df.sparkSession, "job")
    write_table(df, root, name)
    return read_table(df.sparkSession, root, name)


def last_campaign_click(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last campaign link that each purchase's buyer had followed by then."""
    landings = spark.read.parquet(raw_path(tables_dir, "campaign_landings"))
    return as_of.last_campaign_click(open_models(spark, tables_dir).stage_events, landings)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of products that are often in one purchase."""
    raw = open_models(spark, tables_dir).raw_events
    bought = patterns.baskets(staging.stage_events(raw, extra=("items",)))
    return patterns.products_bought_together(_written(bought, "baskets"))


def paths_to_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page sequences common before purchases, and how often they end without one."""
    views = patterns.page_views(open_models(spark, tables_dir).stage_events)
    return patterns.paths_to_purchase(_written(views, "page_views"))


def time_to_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each channel's users who have bought, by days since their first session."""
    return customers.time_to_purchase(open_models(spark, tables_dir).sessions)


def channel_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users, buyers and revenue per combination of channels."""
    return customers.channel_overlap(open_models(spark, tables_dir).sessions)


def acquisition_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per new customer by month and channel, under the four attribution models."""
    m = open_models(spark, tables_dir)
    return customers.acquisition_cost(m.sessions, m.channel_daily_spend)


def device_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Engagement and purchases per device, operating system and browser, with subtotals."""
    return session_ops.device_engagement(open_models(spark, tables_dir).stage_events)


def channel_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a channel's daily sessions or spend moved to a new level."""
    return breaks.channel_breaks(open_models(spark, tables_dir).marketing_performance)


def customer_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's expected revenue in the last 30 days of the data, beside the actual one."""
    return value.customer_value(open_models(spark, tables_dir).sessions)


def channel_daily_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_models(spark, tables_dir).channel_daily_spend


def channel_daily_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_models(spark, tables_dir).channel_daily_sessions


def channel_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_models(spark, tables_dir).channel_dimension


def date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_models(spark, tables_dir).date_dimension


def session_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_models(spark, tables_dir).session_facts


def spend_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_models(spark, tables_dir).spend_facts


def credit_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return open_models(spark, tables_dir).credit_facts


def marketing_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dense channel-by-day report."""
    return open_models(spark, tables_dir).marketing_performance


# Distinct-user estimates ------------------------------------------------------


def approx_channel_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_ops.approx_channel_daily_users(open_models(spark, tables_dir).sessions)


def funnel_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions per day and channel reaching each of the eight funnel steps."""
    m = open_models(spark, tables_dir)
    return session_ops.funnel_by_channel(m.stage_events, m.sessions)


def approx_channel_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_ops.approx_channel_users(open_models(spark, tables_dir).sessions)


# Metrics ----------------------------------------------------------------------


def _metrics(spark: SparkSession, tables_dir: str, *group_by) -> DataFrame:
    report = open_models(spark, tables_dir).marketing_performance
    return query_metrics(report, ALL_METRICS, group_by)


def metrics_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir)


def metrics_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir, "channel_name")


def metrics_by_channel_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir, "channel_type")


def metrics_by_month_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir, "month_name")


def metrics_by_day_of_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir, "day_of_week_name")


def metrics_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir, metric_time("day").alias("metric_time"))


def metrics_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir, metric_time("week").alias("metric_time"))


def metrics_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir, metric_time("month").alias("metric_time"))


def metrics_by_quarter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir, metric_time("quarter").alias("metric_time"))


def metrics_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir, metric_time("year").alias("metric_time"))


def metrics_by_channel_and_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(
        spark, tables_dir, F.col("channel_name"), metric_time("month").alias("metric_time")
    )


# Data checks ------------------------------------------------------------------


def run_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every model table, then run all 79 checks over the written tables.

    Returns the written check results, one row per check with its failure count.
    """
    m = open_models(spark, tables_dir)
    out_root = work_root(spark, "build")
    full_build_tables(m.raw_events, m.raw_spend, m.channel_groups, out_root)
    return read_table(spark, out_root, CHECK_RESULTS)


def _written_models(spark: SparkSession, tables_dir: str) -> Callable[[str], DataFrame]:
    """Models by name, each written once when a check first asks for it.

    Checks read their models several times; reading written tables keeps each
    one computed once, also for the models built from it, and models that no
    check asks for are not built.
    """
    m = open_models(spark, tables_dir)
    root = work_root(spark, "check")

    def model(name: str) -> DataFrame:
        if name in ("sessions", "channel_dimension"):
            return m.model(name)  # written on first use
        if name not in m.overrides:
            write_table(m.model(name), root, name)
            m.overrides[name] = read_table(spark, root, name)
        return m.overrides[name]

    return model


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_not_null(_written_models(spark, tables_dir))


def check_unique(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique(_written_models(spark, tables_dir))


def check_accepted_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_accepted_values(_written_models(spark, tables_dir))


def check_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_relationships(_written_models(spark, tables_dir))


def check_accepted_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_accepted_range(open_models(spark, tables_dir).model)


def check_unique_combination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique_combination(_written_models(spark, tables_dir))


def check_credit_sums_to_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.custom_check(open_models(spark, tables_dir).model, "credit_sums_to_one")


def check_attributed_revenue_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.custom_check(open_models(spark, tables_dir).model, "attributed_revenue_matches")


def check_session_facts_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.custom_check(open_models(spark, tables_dir).model, "session_facts_reconcile")


def check_spend_facts_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.custom_check(open_models(spark, tables_dir).model, "spend_facts_reconcile")


def check_last_touch_matches_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.custom_check(
        open_models(spark, tables_dir).model, "last_touch_matches_purchases"
    )


def check_spine_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.custom_check(_written_models(spark, tables_dir), "spine_complete")


def check_report_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.custom_check(_written_models(spark, tables_dir), "report_totals")


# Profiles ---------------------------------------------------------------------


def raw_event_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = open_models(spark, tables_dir)
    return profiling.raw_event_defects(m.raw_events, m.stage_events)


def raw_spend_defects(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = open_models(spark, tables_dir)
    return profiling.raw_spend_defects(m.raw_spend, m.stage_ad_spend)


def anonymous_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.anonymous_activity(open_models(spark, tables_dir).stage_events)


def param_key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.param_key_coverage(open_models(spark, tables_dir).raw_events)


def spend_gap_channel_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = open_models(spark, tables_dir)
    return profiling.spend_gap_channel_days(m.marketing_performance, m.spend_facts)


def repeated_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.repeated_transactions(open_models(spark, tables_dir).stage_events)


# Builds and loads -------------------------------------------------------------


def full_build(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write all model tables and check results to ``out_root``; return the report.

    A second build into the same folder replaces every table. By default the
    folder is a fresh one under the session's ``spark.checkpoint.dir``; so it is
    for the other jobs that take an ``out_root``.
    """
    m = open_models(spark, tables_dir)
    out_root = out_root or work_root(spark, "build")
    built = full_build_tables(m.raw_events, m.raw_spend, m.channel_groups, out_root)
    return built.marketing_performance


def build_from_exports(
    spark: SparkSession, events: str, spend: str, channel_groups: str, out_root: str
) -> DataFrame:
    """Build every table from an event export (JSON lines) and a spend file (CSV with a header).

    Returns the names and sizes of the tables written to ``out_root``.
    """
    apply_job_conf(spark)
    return build_tables_from_exports(spark, events, spend, read_channel_groups(spark, channel_groups), out_root)


def load_web_events(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Load the raw event export with its fixed schema into a raw events table."""
    out_root = out_root or work_root(spark, "raw")
    return load_raw_events(spark, raw_path(tables_dir, "web_events"), out_root, "parquet")


def load_ad_spend(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Load the vendor spend file with its fixed schema into a raw spend table."""
    out_root = out_root or work_root(spark, "raw")
    return load_raw_spend(spark, raw_path(tables_dir, "ad_spend"), out_root, "parquet")


# Incremental and streaming ----------------------------------------------------

# Batches the incremental jobs split the raw tables into, in delivery order.
DEFAULT_BATCHES = 3


def merge_staged_events(
    spark: SparkSession, tables_dir: str, batches: int = DEFAULT_BATCHES, out_root: str | None = None
) -> DataFrame:
    """Merge raw events into the staged events table batch by batch, by event key."""
    raw = read_raw_events(spark, tables_dir)
    return merge_event_batches(raw, batches, out_root or work_root(spark, "merge"))


def incremental_build(
    spark: SparkSession, tables_dir: str, batches: int = DEFAULT_BATCHES, out_root: str | None = None
) -> DataFrame:
    """Fold the raw tables into every model table batch by batch; return the final report.

    With the ``out_root`` of an earlier run, only rows that it has not read are folded in.
    """
    m = open_models(spark, tables_dir)
    build = IncrementalBuild(spark, out_root or work_root(spark, "incremental"), m.channel_groups)
    return build.run(m.raw_events, m.raw_spend, batches)


def _stream_source(tables_dir: str, table: str) -> str:
    # A brace glob names exactly the table's file or folder; file streams
    # take a folder or glob, not a bare file path.
    return posixpath.join(tables_dir.rstrip("/"), "{" + f"{table}.parquet" + "}")


def stream_staged_events(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Stage raw events read as a stream; equals stage_events on the whole table."""
    apply_job_conf(spark)
    return stream_jobs.stream_staged_events(
        spark, _stream_source(tables_dir, "web_events"), out_root or work_root(spark, "stream")
    )


def stream_sessions(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Sessions maintained from raw events read as a stream."""
    apply_job_conf(spark)
    return stream_jobs.stream_sessions(
        spark, _stream_source(tables_dir, "web_events"), out_root or work_root(spark, "stream")
    )


def stream_channel_daily_sessions(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Daily channel session counts maintained from raw events read as a stream."""
    apply_job_conf(spark)
    return stream_jobs.stream_channel_daily_sessions(
        spark, _stream_source(tables_dir, "web_events"), out_root or work_root(spark, "stream")
    )


def stream_spend_upsert(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Daily channel spend maintained from vendor spend read as a stream."""
    apply_job_conf(spark)
    return stream_jobs.stream_spend_upsert(
        spark, _stream_source(tables_dir, "ad_spend"), out_root or work_root(spark, "stream")
    )


def stream_idle_carts(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Alerts for carts left for 24 hours, from raw events read as a stream."""
    apply_job_conf(spark)
    return stream_carts.stream_idle_carts(
        spark, _stream_source(tables_dir, "web_events"), out_root or work_root(spark, "stream")
    )
