"""The eight reports as catalog views over the stored summaries.

The catalog also names the current version of each summary. A refresh moves
these names, so every view shows the new data from then on, in any session that
shares the catalog, without being published again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tidemark.config import WarehouseConfig
from tidemark.operators.reports import RFM_SEGMENTS

DATABASE = "shop_reports"

# Display labels of the reports' columns, and of the values of three of them.
COLUMN_LABELS = {
    "ads_global_trend": {
        "event_date": "日期",
        "pv_total": "总浏览量(PV)",
        "dau_total": "日活/去重用户数(UV)",
        "pv_per_uv": "人均浏览深度(PV/UV)",
        "actions_per_user": "人均行为次数(购买强度)",
    },
    "ads_user_retention": {
        "base_date": "活跃基准日期",
        "active_users": "当日活跃总人数",
        "retained_d1": "次日留存人数",
        "retention_rate_d1": "次日留存率(%)",
        "retained_d3": "三日留存人数",
        "retention_rate_d3": "三日留存率(%)",
    },
    "ads_behavior_trend": {
        "event_date": "日期",
        "pv_total": "点击量(PV)",
        "cart_total": "加购量(Cart)",
        "fav_total": "收藏量(Fav)",
        "buy_total": "购买量(Buy)",
    },
    "ads_conversion_funnel": {},
    "ads_user_rfm_model": {
        "segment": "用户分类标签",
        "user_cnt": "用户数",
        "buy_cnt": "总贡献购买次数",
        "buys_per_user": "群组人均贡献单量",
    },
    "ads_user_source": {
        "user_type": "用户群体",
        "user_cnt": "总人数",
        "buy_cnt": "贡献购买总量",
        "buys_per_user": "人均购买单量",
    },
    "ads_category": {
        "category_id": "品类类目ID",
        "pv_cnt": "总浏览量",
        "buy_cnt": "总购买量",
        "buy_share": "购买占比_BuyShare(%)",
    },
    "ads_item": {
        "item_id": "商品ID",
        "pv_cnt": "总浏览量",
        "buy_cnt": "总购买量",
        "buy_share": "购买占比_BuyShare(%)",
    },
}
VALUE_LABELS = {
    "stage": {"pv": "浏览(PV)", "cart_fav": "收藏/加购(Cart+Fav)", "buy": "购买(Buy)"},
    "segment": {
        "key_value": "重要价值用户",
        "key_develop": "重要发展用户",
        "key_retain": "重要保持用户",
        "key_win_back": "重要挽留用户",
        "general_value": "一般价值用户",
        "general_develop": "一般发展用户",
        "general_retain": "一般保持用户",
        "churned": "流失用户",
    },
    "user_type": {"existing": "老用户(存量)", "new": "新用户(增量)"},
}


def _ratio(a: str, b: str) -> str:
    """``a / b`` rounded half up to four places in whole numbers, NULL if ``b`` is 0."""
    return f"(({a}) * 20000 + ({b})) DIV nullif(2 * ({b}), 0) / 10000D"


def _choice(column: str, labels: dict[str, str]) -> str:
    cases = " ".join(f"WHEN '{value}' THEN '{label}'" for value, label in labels.items())
    return f"CASE {column} {cases} END"


def report_statements(cfg: WarehouseConfig, database: str = DATABASE) -> dict[str, str]:
    """The SELECT of each report over the summary tables of ``database``, with plain column names."""
    first, *later = cfg.retention_days
    retention = [
        f"IF(date_add(login_date, {n}) <= DATE'{cfg.end_date}', sum(back_{n}), NULL) AS retained_d{n}" for n in (first, *later)
    ]
    returns = [
        f"count(*) OVER (PARTITION BY user_id ORDER BY unix_date(login_date) RANGE BETWEEN {n} FOLLOWING AND {n} FOLLOWING) AS back_{n}"
        for n in (first, *later)
    ]
    rates = [f"retained_d{n}, {_ratio(f'retained_d{n}', 'active_users')} AS retention_rate_d{n}" for n in (first, *later)]
    segment = " ".join(
        f"WHEN {'' if r else 'NOT '}r AND {'' if f else 'NOT '}f AND {'' if m else 'NOT '}m THEN '{name}'"
        for (r, f, m), name in RFM_SEGMENTS.items()
    )

    def people(kind: str, rows: str) -> str:
        return (
            f"SELECT {kind}, user_cnt, buy_cnt, {_ratio('buy_cnt', 'user_cnt')} AS buys_per_user FROM"
            f" (SELECT {kind}, count(*) AS user_cnt, sum(total_buy_cnt) AS buy_cnt FROM ({rows}) GROUP BY {kind})"
        )

    def shares(table: str, key: str, order: str) -> str:
        return (
            f"SELECT {key}, sum(pv_cnt) AS pv_cnt, sum(buy_cnt) AS buy_cnt,"
            f" {_ratio('sum(buy_cnt)', f'SELECT sum(buy_cnt) FROM {database}.{table}')} AS buy_share"
            f" FROM {database}.{table} GROUP BY {key} ORDER BY {order}, {key}"
        )

    day, users = f"{database}.dws_global_day", f"{database}.dws_user_lifecycle"
    return {
        "ads_global_trend": f"SELECT event_date, pv_total, dau_total, pv_per_uv,"
        f" {_ratio('pv_total + cart_total + fav_total + buy_total', 'dau_total')} AS actions_per_user FROM {day}",
        "ads_user_retention": f"SELECT login_date AS base_date, active_users, {', '.join(rates)} FROM"
        f" (SELECT login_date, count(*) AS active_users, {', '.join(retention)} FROM"
        f" (SELECT login_date, {', '.join(returns)} FROM {database}.dws_user_retention_base)"
        f" WHERE login_date <= DATE'{cfg.end_date}' GROUP BY login_date)",
        "ads_behavior_trend": f"SELECT event_date, pv_total, cart_total, fav_total, buy_total FROM {day}",
        "ads_conversion_funnel": f"SELECT stage, value, IF(stage = 'pv', NULL, {_ratio('value', 'pv')}) AS conversion_rate FROM"
        f" (SELECT pv, stack(3, 'pv', pv, 'cart_fav', intent, 'buy', buy) AS (stage, value) FROM"
        f" (SELECT sum(pv_total) AS pv, sum(cart_total) + sum(fav_total) AS intent, sum(buy_total) AS buy FROM {day}))",
        "ads_user_rfm_model": people(
            "segment",
            f"SELECT total_buy_cnt, CASE {segment} END AS segment FROM (SELECT total_buy_cnt,"
            f" datediff(DATE'{cfg.as_of}', last_active_date) <= {cfg.recent_days} AS r,"
            " CAST(total_behavior_cnt AS DECIMAL(38,0)) * n >= behaviors AS f, CAST(total_buy_cnt AS DECIMAL(38,0)) * n >= buys AS m"
            f" FROM {users} CROSS JOIN (SELECT count(*) AS n, sum(total_behavior_cnt) AS behaviors, sum(total_buy_cnt) AS buys FROM {users}))",
        ),
        "ads_user_source": people(
            "user_type",
            f"SELECT total_buy_cnt, IF(first_active_date <= DATE'{cfg.cutoff}', 'existing', 'new') AS user_type FROM {users}",
        ),
        "ads_category": shares("dws_category_day", "category_id", "buy_share DESC"),
        "ads_item": shares("dws_item_day", "item_id", "buy_cnt DESC") + f" LIMIT {cfg.top_k}",
    }


def labelled(name: str, statement: str, columns: list[str]) -> str:
    """``statement`` with display labels for its columns and values."""
    shown = []
    for column in columns:
        value = _choice(column, VALUE_LABELS[column]) if column in VALUE_LABELS else column
        shown.append(f"{value} AS `{COLUMN_LABELS[name].get(column, column)}`")
    return f"SELECT {', '.join(shown)} FROM ({statement})"


def point_tables(spark: SparkSession, summary_paths: dict[str, str], database: str = DATABASE) -> None:
    """Let the summaries of ``database`` show the versions stored at ``summary_paths``.

    They are views over the files. Unlike a table's, a view's definition is looked
    up at each use, so sessions that read an earlier version do not stay with it.
    """
    folder = next(iter(summary_paths.values())).rsplit("/", 2)[0]
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}/_{database}'")
    for name, path in summary_paths.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{path}`")


def publish_session_views(
    spark: SparkSession,
    cfg: WarehouseConfig,
    labels: Mapping[str, Mapping[str, str]] | None = None,
    database: str = DATABASE,
) -> None:
    """Create or replace the eight reports as views of this session; ``labels`` may rename columns by view."""
    for name, statement in report_statements(cfg, database).items():
        renamed = (labels or {}).get(name, {})
        shown = ", ".join(f"{c} AS `{renamed.get(c, c)}`" for c in spark.sql(statement).columns)
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT {shown} FROM ({statement})")


def publish_views(spark: SparkSession, cfg: WarehouseConfig, database: str = DATABASE) -> None:
    """Create or replace the eight reports in ``database`` as lasting views with display labels."""
    for name, statement in report_statements(cfg, database).items():
        shown = labelled(name, statement, spark.sql(statement).columns)
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {shown}")
