"""A live dashboard of sales per buyer country, kept up to date by differences.

Purchases are corrected and buyers move, so what a country was credited with may
have to be taken back.  Two stateful streams do this without looking at old rows:

1. Per purchase, the state holds its latest row.  A newer one takes the old amount
   from the old buyer and gives the new amount to the new one.
2. Per buyer, the state holds the latest country and the buyer's totals.  New
   amounts go to that country; a move takes all totals along.

Both streams write through Spark's file sink, which commits every batch once, so
the sums over all differences are exact after any restart.  Amounts are in cents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rowtide.streaming.dedup import use_rocksdb_state
from rowtide.streaming.replicate import start_writer

# What a purchase adds to its buyer: itself, its amount, and 1 if it has an amount.
_TOTALS = ["purchases", "cents", "priced"]
BUYER_CHANGES = "user_id string, purchases long, cents long, priced long"
COUNTRY_CHANGES = "country string, purchases long, cents long, priced long, buyers long"


def _buyer_changes(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take the purchase's old row from its buyer and credit its new one, if a newer one came."""
    old = state.get if state.exists else None
    new = old
    for rows in batches:
        last = rows.loc[rows["offset"].idxmax()]
        if new is None or last["offset"] > new[0]:
            priced = bool(pd.notna(last["cents"]))
            new = (int(last["offset"]), last["user_id"], int(last["cents"]) if priced else 0, int(priced))
    if new is not old:
        state.update(new)
        changes = [(new[1], 1, new[2], new[3])]
        if old is not None:
            changes.append((old[1], -1, -old[2], -old[3]))
        yield pd.DataFrame(changes, columns=["user_id", *_TOTALS])


def _country_changes(key: tuple, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Move a buyer's totals from the old country to the new one, with what was added to them."""
    offset, country, *totals = state.get if state.exists else (-1, None, 0, 0, 0)
    before = (country, *totals)
    for rows in batches:
        moves = rows[rows["offset"].notna()]
        if len(moves):
            last = moves.loc[moves["offset"].idxmax()]
            if last["offset"] > offset:
                offset, country = int(last["offset"]), last["country"]
        totals = [t + int(rows[c].sum()) for t, c in zip(totals, _TOTALS, strict=True)]
    after = (country, *totals)
    state.update((offset, *after))
    if after != before:
        # A purchase without a buyer counts for no one.
        buyers = [int(x[1] > 0 and key[0] is not None) for x in (before, after)]
        changes = [(before[0], *(-x for x in before[1:]), -buyers[0]), (*after, buyers[1])]
        yield pd.DataFrame(changes, columns=["country", *_TOTALS, "buyers"])


class CountrySales:
    """The dashboard below ``root``, fed by streams of decoded purchases and locations."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _start(self, changes: DataFrame, name: str, every: str | None) -> StreamingQuery:
        use_rocksdb_state(self.spark)
        writer = changes.writeStream.format("parquet").outputMode("append").option("path", f"{self.root}/{name}")
        return start_writer(writer, f"{self.root}/checkpoints/{name}", every)

    def start_purchases(self, purchases: DataFrame, every: str | None = None) -> StreamingQuery:
        """Follow the purchases and write what changes for their buyers."""
        cents = F.round(F.col("total").cast("decimal(20,2)") * 100).cast("long").alias("cents")
        rows = purchases.select("purchase_id", "offset", "user_id", cents)
        changes = rows.groupBy("purchase_id").applyInPandasWithState(
            _buyer_changes, BUYER_CHANGES, "offset long, user_id string, cents long, priced long", "append", GroupStateTimeout.NoTimeout
        )
        self._read("buyer_changes", BUYER_CHANGES, create=True)
        return self._start(changes, "buyer_changes", every)

    def start_countries(self, locations: DataFrame, every: str | None = None) -> StreamingQuery:
        """Follow the buyers' countries and what :meth:`start_purchases` has written."""
        added = self.spark.readStream.schema(BUYER_CHANGES).parquet(f"{self.root}/buyer_changes")
        nothing = [F.lit(0).cast("long").alias(c) for c in _TOTALS]
        moves = locations.select("user_id", *nothing, "offset", "country")
        both = added.select("*", F.lit(None).cast("long").alias("offset"), F.lit(None).cast("string").alias("country")).unionByName(moves)
        changes = both.groupBy("user_id").applyInPandasWithState(
            _country_changes,
            COUNTRY_CHANGES,
            "offset long, country string, purchases long, cents long, priced long",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        return self._start(changes, "country_changes", every)

    def _read(self, name: str, schema: str, create: bool = False) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        nothing = self.spark.createDataFrame([], schema)
        if create:
            nothing.write.parquet(f"{self.root}/{name}")
        return nothing

    def read(self) -> DataFrame:
        """``country``, ``purchases``, ``buyers`` and ``revenue`` as of the last finished batch."""
        sums = self._read("country_changes", COUNTRY_CHANGES).groupBy("country").agg(*[F.sum(c).alias(c) for c in [*_TOTALS, "buyers"]])
        revenue = F.when(F.col("priced") > 0, (F.col("cents").cast("decimal(20,0)") / 100).cast("double"))
        return sums.filter(F.col("purchases") > 0).select("country", "purchases", "buyers", revenue.alias("revenue"))
