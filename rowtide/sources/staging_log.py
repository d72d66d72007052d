"""Staging tables as a base and a log of loads, resolved on read.

A load writes its own bundles and nothing else: one row per bundle with the
rules it breaks and its four conformed rows.  A pointer then makes the load
visible, so a bundle's four rows appear together or not at all.  A table is read
by replaying the upserts of all visible loads onto its base in one aggregation.
Reads grow with the loads until :meth:`StagingLog.compact_to` makes them a base.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.entities import ENTITIES, PURCHASES
from rowtide.operators import ingest
from rowtide.operators.upsert import replay_upserts
from rowtide.session import configure
from rowtide.sources.versions import publish_version, published_versions, visible_version

# A bundle is known by the load it landed with and its seq.  It enters the tables
# with ``load``, which is a later one if it was refused at first.
ORDER = ("load", "landed", "seq")
LOAD_SCHEMA = T.StructType(
    [
        *[T.StructField(name, T.LongType()) for name in ORDER],
        T.StructField("accepted", T.BooleanType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
        *[T.StructField(e.name, e.staging_schema()) for e in ENTITIES.values()],
    ]
)


class StagingLog:
    """The four staging tables below ``root``; ``base`` holds them as they were before the first load."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame]):
        self.spark = configure(spark)
        self.root = root.rstrip("/")
        self.base = base

    def last_load(self) -> int | None:
        """The number of the newest visible load."""
        found = visible_version(self.spark, self.root)
        return None if found is None else found[0]

    def next_load(self) -> int:
        last = self.last_load()
        return 1 if last is None else last + 1

    def load(self, bundles: DataFrame, number: int) -> None:
        """Check ``bundles`` and add them as load ``number``.

        A bundle is refused whole if any of its rows breaks a staging rule.  A retry
        under the same number adds nothing twice.
        """
        rows = ingest.bundle_checks(bundles).withColumn("accepted", F.size("reasons") == 0)
        self._publish(rows.withColumn("landed", F.lit(number)), number)

    def _publish(self, rows: DataFrame, number: int) -> None:
        path = f"{self.root}/loads/{number:012d}/attempt={uuid.uuid4().hex[:12]}"
        numbered = rows.withColumn("load", F.lit(number))
        numbered.select(*[F.col(f.name).cast(f.dataType) for f in LOAD_SCHEMA.fields]).write.parquet(path)
        publish_version(self.spark, self.root, number, path)

    def loaded(self) -> DataFrame:
        """The bundles of all visible loads, refused ones included."""
        if self.last_load() is None:
            return self.spark.createDataFrame([], LOAD_SCHEMA)
        return self.spark.read.schema(LOAD_SCHEMA).parquet(*[path for _, path in published_versions(self.spark, self.root)])

    def _entered(self, name: str) -> DataFrame:
        """Rows of table ``name`` in the order of their upserts, those of the base first."""
        first = [F.lit(-1).cast("long").alias(c) for c in ORDER]
        return self.base[name].select(*first, *ENTITIES[name].columns).unionByName(
            self.loaded().filter("accepted").select(*ORDER, f"{name}.*")
        )

    def read(self, name: str) -> DataFrame:
        """Table ``name`` after all visible loads, one row per key."""
        entity = ENTITIES[name]
        return replay_upserts(self._entered(name), entity.key, entity.update_column, ORDER)

    def quarantine(self) -> DataFrame:
        """Refused bundles with their reasons; ``recovered_by`` is the load that took a purchase from one, or NULL."""
        loaded = self.loaded()
        recovered = loaded.filter(F.col("accepted") & (F.size("reasons") > 0)).groupBy("landed", "seq").agg(F.min("load").alias("recovered_by"))
        return loaded.filter(~F.col("accepted")).join(recovered, ["landed", "seq"], "left").select("landed", "seq", "reasons", "recovered_by")

    def recover_purchases(self, number: int) -> DataFrame:
        """Add the purchases of refused bundles whose buyer is known, as load ``number``.

        The purchase itself must break no rule, its buyer must have a user, a login
        and a location, and its key must be new.  Returns the purchases added, with
        the ``seq`` of the first bundle that each came from.
        """
        purchase_is_right = ~F.exists("reasons", lambda r: r.startswith(f"{PURCHASES.name}."))
        rows = self.loaded().filter(~F.col("accepted") & purchase_is_right)
        buyer, key = F.col("purchases.user_id"), F.col("purchases.purchase_id")
        for name, entity in ENTITIES.items():
            keys = self._entered(name).select(F.col(entity.key).alias("_key"))
            if entity is PURCHASES:
                rows = rows.join(keys, key == F.col("_key"), "left_anti")
            else:
                rows = rows.join(keys, buyer == F.col("_key"), "left_semi")
        others = [F.lit(None).cast(e.staging_schema()).alias(e.name) for e in ENTITIES.values() if e is not PURCHASES]
        self._publish(rows.select("landed", "seq", F.lit(True).alias("accepted"), "reasons", "purchases", *others), number)
        added = self.loaded().filter(F.col("load") == number).select(*ORDER, F.col("seq").alias("first_seq"), "purchases.*")
        table = replay_upserts(added, PURCHASES.key, PURCHASES.update_column, ORDER)
        return table.select(F.col("first_seq").alias("seq"), *PURCHASES.columns)

    def compact_to(self, root: str) -> StagingLog:
        """Write the tables as the base of a new log below ``root``, which readers then switch to.

        This log stays as it is, and so does its quarantine.
        """
        if root.rstrip("/") == self.root:
            raise ValueError("compaction must write to a new location")
        base = {}
        for name, entity in ENTITIES.items():
            path = f"{root.rstrip('/')}/base/{name}"
            self.read(name).write.parquet(path)
            base[name] = self.spark.read.schema(entity.staging_schema()).parquet(path)
        return StagingLog(self.spark, root, base)
