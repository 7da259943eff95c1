"""Explicit schemas of the raw inputs and the stored tables."""

from pyspark.sql.types import (
    ByteType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

RAW_COLUMNS = ("user_id", "item_id", "category_id", "behavior_type", "time_stamp")

RAW_LOG = StructType(
    [
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("category_id", LongType()),
        StructField("behavior_type", StringType()),
        StructField("time_stamp", LongType()),
    ]
)

FEED = StructType(RAW_LOG.fields + [StructField("arrival_ts", TimestampType())])

LOG_LINES = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

ITEM_PRICES = StructType(
    [
        StructField("item_id", LongType()),
        StructField("valid_from", LongType()),
        StructField("price_cents", LongType()),
    ]
)

PROMO_DAYS = StructType(
    [
        StructField("promo_date", DateType()),
        StructField("promo_name", StringType()),
        StructField("phase", StringType()),
    ]
)

FACT = StructType(
    [
        StructField("id", LongType()),
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("category_id", LongType()),
        StructField("behavior_type", StringType()),
        StructField("event_time", TimestampNTZType()),
        StructField("event_date", DateType()),
        StructField("event_hour", IntegerType()),
        StructField("is_pv", ByteType()),
        StructField("is_cart", ByteType()),
        StructField("is_fav", ByteType()),
        StructField("is_buy", ByteType()),
    ]
)

FACT_COLUMNS = tuple(f.name for f in FACT.fields)
EVENT_KEY = ("user_id", "item_id", "category_id", "behavior_type", "event_time")

USER_DAY = StructType(
    [
        StructField("user_id", LongType()),
        StructField("pv_cnt", LongType()),
        StructField("cart_cnt", LongType()),
        StructField("fav_cnt", LongType()),
        StructField("buy_cnt", LongType()),
        StructField("behavior_cnt", LongType()),
        StructField("event_date", DateType()),
    ]
)
USER_DAY_COLUMNS = ("user_id", "event_date", "pv_cnt", "cart_cnt", "fav_cnt", "buy_cnt", "behavior_cnt")
