"""A live revenue board: purchases and revenue per hour, as the feed arrives.

Spark's streaming state holds the purchases already counted and the sum of each
hour, so a redelivered copy adds nothing, a late event corrects its own hour,
and a restart goes on where the last finished micro-batch ended. Nothing stored
is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.config import WarehouseConfig
from tidemark.operators import clean, revenue
from tidemark.plans import storage
from tidemark.streaming.feed import FILES_PER_BATCH

BOARD = "event_date date, event_hour int, buy_cnt long, unpriced_cnt long, gmv_cents long"


def hourly_sales(feed: DataFrame, prices: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Purchases, those without a price, and revenue per hour of the event; ``feed`` may be a stream.

    There is no limit on lateness: cleaning bounds event times to the window,
    and with them the purchases that the state has to remember.
    """
    purchases = clean.events(feed.where(clean.normalized_behavior() == "buy"), cfg)
    return revenue.with_price(purchases, prices, cfg).groupBy("event_date", "event_hour").agg(*revenue.sales())


def run_board(
    spark: SparkSession,
    feed_path: str,
    prices: DataFrame,
    cfg: WarehouseConfig,
    root: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> None:
    """Bring the board under ``root`` up to date with every file under ``feed_path``.

    Each micro-batch replaces the board, at most one row per hour of the window,
    so writing one twice after a stop changes nothing. Its few rows are brought
    together by a shuffle, so that no task holds the state of all others.
    """
    feed = spark.readStream.schema(schemas.FEED).option("maxFilesPerTrigger", max_files_per_trigger).parquet(feed_path)
    query = (
        hourly_sales(feed, prices, cfg)
        .writeStream.outputMode("complete")
        .foreachBatch(lambda hours, _: storage.replace_table(hours.repartition(1), f"{root}/board") and None)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_board(spark: SparkSession, root: str) -> DataFrame:
    """The board as of the last micro-batch, with each day's running revenue."""
    path = storage.current_path(spark, f"{root}/board")
    hours = spark.read.schema(BOARD).parquet(path) if path else spark.createDataFrame([], BOARD)
    so_far = Window.partitionBy("event_date").orderBy("event_hour")
    return hours.withColumn("day_gmv_cents", F.sum("gmv_cents").over(so_far))
