"""Streaming dashboard of purchases and revenue per hour of purchase time.

Each purchase counts once, with the values of its lowest-offset message.  A
micro-batch only appends its own purchases, one row each, to a first-row keyed
table; the hours are summed when the dashboard is read.  No batch looks at
earlier ones, and a batch written twice after a crash adds nothing, since a
purchase keeps one row however often it was written.  There is no watermark,
so no purchase is dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rowtide.operators.dashboards import money_sum
from rowtide.sources.keyed_table import KeyedTable
from rowtide.streaming.replicate import start_replication

PURCHASE_FIELDS = T.StructType(
    [
        T.StructField("purchase_id", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("total", T.DoubleType()),
    ]
)


def hourly_totals(first: DataFrame) -> DataFrame:
    """Purchases and revenue per UTC hour over first-seen purchase rows."""
    return (
        first.filter(F.col("timestamp").isNotNull())
        .groupBy(F.window("timestamp", "1 hour").getField("start").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("purchases"), money_sum("total").alias("revenue"))
    )


class HourlyRevenue:
    """The first-row purchase table of one dashboard, below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        path = f"{root.rstrip('/')}/first_purchases"
        self.purchases = KeyedTable(spark, path, "purchase_id", PURCHASE_FIELDS, keep="first")

    def start(self, purchases: DataFrame, checkpoint: str) -> StreamingQuery:
        """Start a bounded run over a stream of decoded purchases (see ``change_rows``)."""
        rows = purchases.select("purchase_id", "partition", "offset", "timestamp", "total")
        return start_replication(rows, self.purchases, checkpoint)

    def read(self) -> DataFrame:
        """The hours so far; :meth:`KeyedTable.compact_to` keeps long histories quick to read."""
        return hourly_totals(self.purchases.read())
