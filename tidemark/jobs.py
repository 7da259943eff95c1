"""Runnable jobs: one function per query, each taking (spark, source_dir).

``source_dir`` holds the input tables as ``<name>.parquet``: ``behavior_log``
(the raw event log), ``behavior_feed`` (the delivery stream), ``log_lines``
(delivered CSV text), ``item_prices`` (the price list) and ``promo_days``
(the promotion calendar). Jobs that
store tables write under a fresh folder of the session's checkpoint folder.
All use the default window, 2017-11-25 to 2017-12-03 at UTC+8.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tidemark.config import DEFAULT_CONFIG as CFG
from tidemark.operators import (
    affinity,
    assortment,
    audience,
    clean,
    conversion,
    models,
    products,
    quality,
    reports,
    revenue,
    sketches,
    summaries,
    traffic,
    users,
)
from tidemark.plans import incremental, storage, views, warehouse
from tidemark.schemas import FACT_COLUMNS
from tidemark.streaming import reminders, sales
from tidemark.streaming.feed import FeedIngest
from tidemark.sources import (
    read_behavior_log,
    read_item_prices,
    read_log_lines,
    read_promo_days,
    rejected_log_lines,
)

log = logging.getLogger(__name__)


def raw_log(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_behavior_log(spark, f"{source_dir}/behavior_log.parquet")


def clean_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.events(raw_log(spark, source_dir), CFG)


def _summaries(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return warehouse.summary_plans(clean_events(spark, source_dir))


def _lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return _summaries(spark, source_dir)["dws_user_lifecycle"]


# Load and clean -------------------------------------------------------------


def fact_table_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the fact table (partitioned by event date) and return it as stored."""
    root = storage.new_run_folder(spark, "fact_table_build")
    path = warehouse.write_fact(raw_log(spark, source_dir), CFG, root)
    return spark.read.parquet(path).select(*FACT_COLUMNS)


def raw_log_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write rejected raw rows with reasons to a quarantine table and return it."""
    root = storage.new_run_folder(spark, "raw_log_quarantine")
    path = storage.replace_table(
        quality.quarantine(raw_log(spark, source_dir), CFG), f"{root}/quarantine"
    )
    return spark.read.parquet(path)


def raw_log_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.quality_report(raw_log(spark, source_dir), CFG)


def log_prefix_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.prefix_sample(spark, f"{source_dir}/behavior_log.parquet", 1_048_562, CFG)


# Summaries ------------------------------------------------------------------


def _summary(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return _summaries(spark, source_dir)[name]


def _stored_summary(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Write one summary table (replacing any earlier version) and read it back."""
    root = storage.new_run_folder(spark, name)
    path = storage.replace_table(_summary(spark, source_dir, name), f"{root}/{name}")
    return spark.read.parquet(path)


def dws_user_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_summary(spark, source_dir, "dws_user_day")


def dws_global_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_summary(spark, source_dir, "dws_global_day")


def dws_item_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_summary(spark, source_dir, "dws_item_day")


def dws_category_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_summary(spark, source_dir, "dws_category_day")


def dws_hour_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_summary(spark, source_dir, "dws_hour_day")


def dws_user_lifecycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_summary(spark, source_dir, "dws_user_lifecycle")


def dws_user_retention_base(spark: SparkSession, source_dir: str) -> DataFrame:
    return _stored_summary(spark, source_dir, "dws_user_retention_base")


# Reports --------------------------------------------------------------------


def _reports(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return warehouse.report_plans(_summaries(spark, source_dir), CFG)


def ads_global_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reports(spark, source_dir)["ads_global_trend"]


def ads_user_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reports(spark, source_dir)["ads_user_retention"]


def ads_behavior_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reports(spark, source_dir)["ads_behavior_trend"]


def ads_conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reports(spark, source_dir)["ads_conversion_funnel"]


def ads_user_rfm_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reports(spark, source_dir)["ads_user_rfm_model"]


def ads_user_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reports(spark, source_dir)["ads_user_source"]


def ads_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reports(spark, source_dir)["ads_category"]


def ads_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return _reports(spark, source_dir)["ads_item"]


def rfm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rfm_scores(_lifecycle(spark, source_dir), CFG.as_of, CFG.recent_days)


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rfm_segments(rfm_scores(spark, source_dir))


def user_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.user_tenure(_lifecycle(spark, source_dir), CFG.cutoff)


# Whole-warehouse jobs -------------------------------------------------------


def warehouse_build(spark: SparkSession, source_dir: str) -> DataFrame:
    root = storage.new_run_folder(spark, "warehouse")
    return warehouse.warehouse_build(spark, raw_log(spark, source_dir), CFG, root)


def summary_tables_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    root = storage.new_run_folder(spark, "summary_refresh")
    fact = spark.read.parquet(warehouse.write_fact(raw_log(spark, source_dir), CFG, root))
    paths = warehouse.refresh_summaries(spark, fact, root)
    return warehouse.row_counts(spark, {n: spark.read.parquet(p) for n, p in paths.items()})


def report_views_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    root = storage.new_run_folder(spark, "report_views")
    fact = spark.read.parquet(warehouse.write_fact(raw_log(spark, source_dir), CFG, root))
    paths = warehouse.refresh_summaries(spark, fact, root)
    warehouse.publish_reports(spark, paths, CFG)
    return warehouse.view_columns(spark)


def bi_views_labelled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the reports as lasting views with display labels; return what another session reads from three of them."""
    root = storage.new_run_folder(spark, "labelled_views")
    fact = spark.read.parquet(warehouse.write_fact(raw_log(spark, source_dir), CFG, root))
    warehouse.refresh_summaries(spark, fact, root, views.DATABASE)
    views.publish_views(spark, CFG)
    reader = spark.newSession()
    parts = [
        f"SELECT '{name}' AS view_name, `{label}` AS label, `{total}` AS total FROM {views.DATABASE}.{name}"
        for name, label, total in (
            ("ads_conversion_funnel", "stage", "value"),
            ("ads_user_rfm_model", "用户分类标签", "用户数"),
            ("ads_user_source", "用户群体", "总人数"),
        )
    ]
    return reader.sql(" UNION ALL ".join(parts))


# Dashboard analyses ---------------------------------------------------------


def hourly_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.hourly_profile(_summaries(spark, source_dir)["dws_hour_day"])


def day_type_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    promo = read_promo_days(spark, f"{source_dir}/promo_days.parquet")
    return traffic.day_type_activity(_summaries(spark, source_dir)["dws_global_day"], promo)


def funnel_dropoff(spark: SparkSession, source_dir: str) -> DataFrame:
    return conversion.funnel_dropoff(ads_conversion_funnel(spark, source_dir))


def intent_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return conversion.intent_conversion(clean_events(spark, source_dir))


def repeat_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.repeat_buyers(_lifecycle(spark, source_dir))


def new_user_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.new_user_conversion(_lifecycle(spark, source_dir))


def segment_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.segment_contribution(ads_user_rfm_model(spark, source_dir))


def item_long_tail(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.item_long_tail(_summaries(spark, source_dir)["dws_item_day"])


def high_traffic_low_conversion_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.high_traffic_low_conversion(
        _summaries(spark, source_dir)["dws_item_day"], "item_id", "item_conversion_rate"
    )


def high_traffic_low_conversion_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.high_traffic_low_conversion(
        _summaries(spark, source_dir)["dws_category_day"], "category_id", "category_conversion_rate"
    )


# Further analyses of the same log ------------------------------------------


def segment_mean_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.segment_mean_thresholds(_lifecycle(spark, source_dir))


def daily_kpi_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _summaries(spark, source_dir)
    return traffic.daily_kpi_summary(
        s["dws_user_day"], s["dws_user_lifecycle"], s["dws_user_retention_base"], CFG.end_date
    )


def retention_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.retention_curve(_summary(spark, source_dir, "dws_user_retention_base"), CFG.end_date, 8)


def new_user_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.new_user_cohort_retention(
        _summary(spark, source_dir, "dws_user_retention_base"), CFG.end_date, 8
    )


def daily_new_vs_returning(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.daily_new_vs_returning(_summary(spark, source_dir, "dws_user_retention_base"))


def rfm_by_user_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.rfm_by_user_type(
        _lifecycle(spark, source_dir), CFG.as_of, CFG.recent_days, CFG.cutoff
    )


def segment_behavior_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.segment_behavior_mix(
        _summary(spark, source_dir, "dws_user_day"), CFG.as_of, CFG.recent_days
    )


def top_items_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.top_items_per_category(clean_events(spark, source_dir), 3)


def cart_to_buy_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    return conversion.cart_to_buy_latency(clean_events(spark, source_dir))


def first_purchase_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    return conversion.first_purchase_delay(clean_events(spark, source_dir))


def hour_of_day_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.hour_of_day_conversion(clean_events(spark, source_dir))


def item_behavior_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.item_behavior_totals(clean_events(spark, source_dir))


def _sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.user_sessions(clean_events(spark, source_dir), 1800)


def user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return _sessions(spark, source_dir).drop("intent_cnt")


def session_summary_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.session_summary_daily(_sessions(spark, source_dir))


def suspect_crawler_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Only events of users with very many rows on a day are looked at closely: one user for 1,000 rows at most."""
    busy = users.busy_users(_valid_events(spark, source_dir), 1000)
    events = clean.events(raw_log(spark, source_dir).join(busy.hint("broadcast"), "user_id", "left_semi"), CFG)
    return users.suspect_crawler_users(warehouse.summary_plans(events)["dws_user_day"], 1000)


def repeat_purchase_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.repeat_purchase_items(clean_events(spark, source_dir))


def user_category_preference(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.user_category_preference(clean_events(spark, source_dir))


def item_category_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.item_category_conflicts(clean_events(spark, source_dir))


def cart_abandonment(spark: SparkSession, source_dir: str) -> DataFrame:
    return conversion.cart_abandonment(clean_events(spark, source_dir))


def fav_conversion_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return conversion.fav_conversion_by_category(clean_events(spark, source_dir))


def user_activity_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.user_activity_profile(clean_events(spark, source_dir))


def user_level_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.user_level_funnel(_summary(spark, source_dir, "dws_user_day"))


# CSV deliveries and incremental merges --------------------------------------


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_log_lines(spark, f"{source_dir}/log_lines.parquet")


def csv_log_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed rows of the delivered lines; rejected lines go to a quarantine table."""
    root = storage.new_run_folder(spark, "csv_log_load")
    return incremental.load_delivery(_lines(spark, source_dir), f"{root}/csv_rejected")


def csv_rejected_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return rejected_log_lines(_lines(spark, source_dir))


def _merged_fact(spark: SparkSession, source_dir: str) -> tuple[str, DataFrame]:
    """Build the fact table from the log, merge the CSV delivery; return (root, raw delivery)."""
    root = storage.new_run_folder(spark, "merge")
    fact_table = f"{root}/{warehouse.FACT_TABLE}"
    incremental.create_fact(raw_log(spark, source_dir), CFG, fact_table)
    lines = _lines(spark, source_dir)
    delivery = incremental.load_delivery(lines, f"{root}/csv_rejected", f"{root}/csv_loaded")
    incremental.merge_delivery(spark, delivery, CFG, fact_table, incremental.delivery_id(lines))
    return root, delivery


def fact_append_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    root, _ = _merged_fact(spark, source_dir)
    return incremental.read_fact(spark, f"{root}/{warehouse.FACT_TABLE}")


def user_day_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    root = storage.new_run_folder(spark, "user_day_upsert")
    fact_table = f"{root}/{warehouse.FACT_TABLE}"
    user_day_table = f"{root}/dws_user_day"
    raw = raw_log(spark, source_dir)
    incremental.create_fact(raw, CFG, fact_table)
    incremental.create_user_day(clean.events(raw, CFG), user_day_table)
    lines = _lines(spark, source_dir)
    delivery = incremental.load_delivery(lines, f"{root}/csv_rejected", f"{root}/csv_loaded")
    incremental.merge_delivery(spark, delivery, CFG, fact_table, incremental.delivery_id(lines))
    incremental.upsert_user_day(spark, delivery, CFG, fact_table, user_day_table)
    return incremental.read_user_day(spark, user_day_table)


def user_lifecycle_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    root = storage.new_run_folder(spark, "lifecycle_upsert")
    fact_table = f"{root}/{warehouse.FACT_TABLE}"
    user_day_table = f"{root}/dws_user_day"
    lifecycle_table = f"{root}/dws_user_lifecycle"
    raw = raw_log(spark, source_dir)
    incremental.create_fact(raw, CFG, fact_table)
    incremental.create_user_day(clean.events(raw, CFG), user_day_table)
    storage.replace_table(
        summaries.dws_user_lifecycle(incremental.read_user_day(spark, user_day_table)),
        lifecycle_table,
    )
    lines = _lines(spark, source_dir)
    delivery = incremental.load_delivery(lines, f"{root}/csv_rejected", f"{root}/csv_loaded")
    incremental.merge_delivery(spark, delivery, CFG, fact_table, incremental.delivery_id(lines))
    incremental.upsert_user_day(spark, delivery, CFG, fact_table, user_day_table)
    path = incremental.upsert_lifecycle(spark, delivery, CFG, user_day_table, lifecycle_table)
    return spark.read.parquet(path)


def warehouse_incremental_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the CSV delivery into a built warehouse, refresh only what it changes, and return the changed figures."""
    root = storage.new_run_folder(spark, "incremental_refresh")
    fact_table = f"{root}/{warehouse.FACT_TABLE}"
    incremental.create_fact(raw_log(spark, source_dir), CFG, fact_table)
    paths = incremental.refresh_days(spark, fact_table, root)
    warehouse.publish_reports(spark, paths, CFG)
    lines = _lines(spark, source_dir)
    delivery = incremental.load_delivery(lines, f"{root}/csv_rejected", f"{root}/csv_loaded")
    batch_id = incremental.delivery_id(lines)
    incremental.merge_delivery(spark, delivery, CFG, fact_table, batch_id)
    paths = incremental.refresh_days(spark, fact_table, root, incremental.delivered_days(delivery, CFG))
    views.point_tables(spark, paths)
    return incremental.changed_figures(spark, fact_table, paths["dws_user_day"], batch_id)


# Sketches -------------------------------------------------------------------


def _valid_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean.valid_events(raw_log(spark, source_dir), CFG)


def approx_daily_uv(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_daily_uv(_valid_events(spark, source_dir))


def approx_hourly_uv(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_hourly_uv(_valid_events(spark, source_dir))


def approx_distinct_items_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_distinct_items_by_category(_valid_events(spark, source_dir))


def heavy_hitter_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.heavy_hitter_items(clean_events(spark, source_dir), 0.001)


def approx_user_activity_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return sketches.approx_user_activity_quantiles(_lifecycle(spark, source_dir))


# Learned models -------------------------------------------------------------


def kmeans_user_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.kmeans_user_clusters(_lifecycle(spark, source_dir), CFG.as_of, k=8)


def purchase_propensity_model(spark: SparkSession, source_dir: str) -> DataFrame:
    scored, auc = models.purchase_propensity_model(
        clean_events(spark, source_dir), CFG.start_date, CFG.end_date
    )
    log.info("purchase propensity: held-out AUC %.4f", auc)
    return scored


def churn_prediction_model(spark: SparkSession, source_dir: str) -> DataFrame:
    scored, auc = models.churn_prediction_model(
        _summary(spark, source_dir, "dws_user_day"), CFG.start_date, CFG.end_date
    )
    log.info("churn: held-out AUC %.4f", auc)
    return scored


# Streaming ingest of the feed -----------------------------------------------


def _ingested_feed(spark: SparkSession, source_dir: str, *running: str) -> FeedIngest:
    """Run the streaming ingest over the whole feed into a fresh folder, with the summaries named."""
    root = storage.new_run_folder(spark, "feed")
    ingest = FeedIngest(spark, root, CFG, running=running)
    # A glob, so the stream watches every matching feed file of the folder.
    ingest.run(f"{source_dir}/behavior_feed*.parquet", f"{root}/_checkpoint")
    return ingest


def stream_fact_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingested_feed(spark, source_dir).fact_rows()


def stream_rejected_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingested_feed(spark, source_dir).rejected()


def stream_global_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingested_feed(spark, source_dir, "global_day").global_day_rows()


def stream_hour_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingested_feed(spark, source_dir, "hour_day").hour_day_rows()


def stream_hour_counts_on_time(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingested_feed(spark, source_dir, "on_time").hour_counts_on_time()


def stream_late_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingested_feed(spark, source_dir).late_events(3600)


def stream_arrival_lag_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingested_feed(spark, source_dir, "arrival_lag").arrival_lag_profile()


def stream_conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.ads_conversion_funnel(_ingested_feed(spark, source_dir, "global_day").global_day_rows())


def stream_user_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingested_feed(spark, source_dir, "user_day").user_day_rows()


def stream_hourly_top_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ingested_feed(spark, source_dir).hourly_top_items(5)



# Further behaviour analyses --------------------------------------------------


def return_interval_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.return_interval_profile(_summary(spark, source_dir, "dws_user_retention_base"))


def category_hour_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.category_hour_heatmap(clean_events(spark, source_dir))


def session_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return users.session_funnel(_sessions(spark, source_dir))


def item_repurchase_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    return products.item_repurchase_cycle(clean_events(spark, source_dir))


def crawler_excluded_daily_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return traffic.crawler_excluded_daily_trend(_summary(spark, source_dir, "dws_user_day"), 1000)


def purchase_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    return conversion.purchase_paths(clean_events(spark, source_dir))


# Revenue ----------------------------------------------------------------------


def _prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_item_prices(spark, f"{source_dir}/item_prices.parquet")


def priced_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all purchases with their prices, for the revenue reports, and return them as stored."""
    root = storage.new_run_folder(spark, "priced_purchases")
    purchases = revenue.priced_purchases(clean_events(spark, source_dir), _prices(spark, source_dir), CFG)
    return spark.read.parquet(storage.replace_table(purchases, f"{root}/priced_purchases"))


def gmv_contribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.gmv_contribution(
        priced_purchases(spark, source_dir), rfm_segments(spark, source_dir), user_tenure(spark, source_dir)
    )


def gmv_change_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue.gmv_change_drivers(
        _summary(spark, source_dir, "dws_global_day"), priced_purchases(spark, source_dir)
    )


# Assortment and prices --------------------------------------------------------


def item_pool_review(spark: SparkSession, source_dir: str) -> DataFrame:
    root = storage.new_run_folder(spark, "item_pool_review")

    def store(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(storage.replace_table(df, f"{root}/{name}"))

    item_day = _summary(spark, source_dir, "dws_item_day")
    return assortment.item_pool_review(item_day, priced_purchases(spark, source_dir), store)


def price_change_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return assortment.price_change_effect(clean_events(spark, source_dir), _prices(spark, source_dir), CFG)


def promo_category_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    promo = read_promo_days(spark, f"{source_dir}/promo_days.parquet")
    return assortment.promo_category_uplift(_summary(spark, source_dir, "dws_category_day"), promo, CFG)


# Campaigns --------------------------------------------------------------------


def campaign_audience(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the marketing list by segment, replacing an earlier one whole, and return it as stored.

    Many parts read the clean events, so these are stored first.
    """
    root = storage.new_run_folder(spark, "campaign_audience")
    events = spark.read.parquet(storage.replace_table(clean_events(spark, source_dir), f"{root}/events"))
    summaries = warehouse.summary_plans(events)
    lifecycle = summaries["dws_user_lifecycle"]
    found = audience.campaign_audience(
        events,
        _prices(spark, source_dir),
        reports.rfm_segments(reports.rfm_scores(lifecycle, CFG.as_of, CFG.recent_days)),
        reports.user_tenure(lifecycle, CFG.cutoff),
        users.suspect_crawler_users(summaries["dws_user_day"], 1000),
        CFG,
    )
    stored = storage.replace_table(found, f"{root}/campaign_audience", ("segment",))
    return spark.read.schema(found.schema).parquet(stored).select(*found.columns)


# Recommendations --------------------------------------------------------------


def _interests(spark: SparkSession, source_dir: str, root: str) -> DataFrame:
    """Store what each shopper wants, since several joins read it; suspected crawlers are left out."""
    wanted = affinity.interests(_valid_events(spark, source_dir), suspect_crawler_users(spark, source_dir))
    return spark.read.parquet(storage.replace_table(wanted, f"{root}/interests"))


def related_items(spark: SparkSession, source_dir: str) -> DataFrame:
    root = storage.new_run_folder(spark, "related_items")
    return affinity.related_items(_interests(spark, source_dir, root))


def user_recommendations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store ten recommendations per shopper, replacing earlier ones whole, and return them as stored."""
    root = storage.new_run_folder(spark, "user_recommendations")
    wanted = _interests(spark, source_dir, root)
    found = affinity.recommendations(wanted, affinity.related_items(wanted))
    return spark.read.parquet(storage.replace_table(found, f"{root}/user_recommendations"))


# Live boards over the feed -----------------------------------------------------


def stream_live_gmv(spark: SparkSession, source_dir: str) -> DataFrame:
    root = storage.new_run_folder(spark, "live_gmv")
    sales.run_board(spark, f"{source_dir}/behavior_feed*.parquet", _prices(spark, source_dir), CFG, root)
    return sales.read_board(spark, root)


def stream_cart_reminders(spark: SparkSession, source_dir: str) -> DataFrame:
    root = storage.new_run_folder(spark, "cart_reminders")
    reminders.run_reminders(spark, f"{source_dir}/behavior_feed*.parquet", CFG, root)
    return reminders.read_reminders(spark, CFG, root)
