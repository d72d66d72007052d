"""Sharding by fixed virtual slots, in DataFrame operations only.

Every row hashes into one of a few thousand slots.  Rows and bytes are summed
per slot, and a slot-to-shard map deals the slots out so that shards hold
nearly equal bytes.  The map has a version and is stored; growing or
rebalancing edits the map and moves whole slots, never single rows.  However
large the table is, the map has ``slots`` rows at most, so it can be broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.llm.tables import keep

SLOTS = 4096
# Bytes that a shard file needs for a row besides its text.
ROW_BYTES = 8


def slot_of(key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> Column:
    """Slot of a row: the hash of its key, or of its text where the key is NULL."""
    hashed = F.when(F.col(key).isNull(), F.xxhash64(F.lit("no key"), F.col(text))).otherwise(F.xxhash64(F.col(key)))
    return F.pmod(hashed, F.lit(slots)).cast("int")


def row_sizes(docs: DataFrame, key: str = "doc_id", text: str = "text", slots: int = SLOTS) -> DataFrame:
    """``key``, ``size``, ``text_crc32`` and ``virtual_slot`` of every row.

    A NULL text counts as no bytes.  Rows with equal keys share a slot.
    """
    body = F.coalesce(F.encode(F.col(text), "UTF-8"), F.lit(b""))
    return docs.select(
        F.col(key),
        (F.octet_length(body) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        slot_of(key, text, slots).alias("virtual_slot"),
    )


def slot_totals(sized: DataFrame) -> DataFrame:
    """Rows and bytes of every slot in use: ``virtual_slot``, ``n_rows``, ``n_bytes``."""
    return sized.groupBy("virtual_slot").agg(F.count("*").alias("n_rows"), F.sum("size").alias("n_bytes"))


def deal_slots(totals: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """A slot-to-shard map: ``virtual_slot``, ``n_rows``, ``n_bytes``, ``shard``.

    Slots go, largest first, to the shard with the fewest bytes so far.  With a
    ``current`` map only the slots that its shards hold beyond an equal share
    are dealt anew, and new slots; the others stay where they are.
    """
    if current is None:
        placed = totals.withColumn("shard", F.lit(None).cast("int"))
    else:
        share = totals.agg((F.sum("n_bytes") / shards).alias("share"))
        held = totals.join(current.select("virtual_slot", "shard"), "virtual_slot", "left")
        so_far = F.sum("n_bytes").over(Window.partitionBy("shard").orderBy(F.desc("n_bytes"), "virtual_slot"))
        placed = (
            held.withColumn("so_far", so_far)
            .join(F.broadcast(share))
            .withColumn("shard", F.when((F.col("so_far") <= F.col("share")) & (F.col("shard") < shards), F.col("shard")))
            .drop("so_far", "share")
        )
    slot = F.struct("n_bytes", "virtual_slot", "n_rows", "shard")
    lists = placed.agg(
        F.sort_array(F.collect_list(F.when(F.col("shard").isNull(), slot)), asc=False).alias("loose"),
        F.collect_list(F.when(F.col("shard").isNotNull(), slot)).alias("fixed"),
    )
    start = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.struct(
            F.aggregate(
                "fixed", F.lit(0).cast("long"), lambda t, x: t + F.when(x["shard"] == s, x["n_bytes"]).otherwise(0)
            ).alias("held"),
            s.alias("shard"),
        ),
    )

    def place(state: Column, item: Column) -> Column:
        least = F.array_min(state["loads"])
        return F.struct(
            F.transform(
                state["loads"],
                lambda x: F.struct(
                    (x["held"] + F.when(x["shard"] == least["shard"], item["n_bytes"]).otherwise(0)).alias("held"),
                    x["shard"].alias("shard"),
                ),
            ).alias("loads"),
            F.concat(state["chosen"], F.array(least["shard"])).alias("chosen"),
        )

    empty = F.struct(start.alias("loads"), F.array().cast("array<int>").alias("chosen"))
    dealt = lists.select("fixed", "loose", F.aggregate("loose", empty, place)["chosen"].alias("chosen"))
    moved = F.zip_with(
        "loose", "chosen", lambda x, s: F.struct(x["n_bytes"].alias("n_bytes"), x["virtual_slot"].alias("virtual_slot"), x["n_rows"].alias("n_rows"), s.alias("shard"))
    )
    return dealt.select(F.inline(F.concat("fixed", moved))).select("virtual_slot", "n_rows", "n_bytes", "shard")


def store_map(slot_map: DataFrame, folder: str, version: int) -> None:
    """Store ``slot_map`` as ``version``; a version is written once and never changed."""
    slot_map.coalesce(1).write.parquet(f"{folder.rstrip('/')}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/version={version}")


def place_rows(sized: DataFrame, slot_map: DataFrame) -> DataFrame:
    """Each row of ``sized`` with its ``shard`` and its place there (``slot``, from 0 without gaps).

    Places follow the virtual slots of a shard, and within one the keys, so only
    the rows of a slot are ever sorted together.
    """
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.select(
        "virtual_slot", "shard", F.coalesce(F.sum("n_rows").over(before), F.lit(0)).alias("slot_start")
    )
    key = sized.columns[0]
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(key, "text_crc32", "size"))
    return (
        sized.withColumn("in_slot", in_slot)
        .join(F.broadcast(starts), "virtual_slot")
        .withColumn("slot", (F.col("slot_start") + F.col("in_slot") - 1).cast("long"))
        .drop("slot_start", "in_slot")
    )


def write_shards(docs: DataFrame, slot_map: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Write ``docs`` in one folder per shard; a column named ``shard`` is replaced."""
    slot, shard = "_virtual_slot", "_shard_of_slot"
    renamed = slot_map.select(F.col("virtual_slot").alias(slot), F.col("shard").alias(shard))
    located = docs.withColumn(slot, slot_of(key, text)).join(F.broadcast(renamed), slot).drop(slot)
    located.drop("shard").withColumnRenamed(shard, "shard").write.partitionBy("shard").parquet(path)


def shard_documents(docs: DataFrame, shards: int, map_folder: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Size, hash, map and place all rows of ``docs``; stores the map as version 1 in ``map_folder``.

    An empty table gives no rows.
    """
    sized = keep(row_sizes(docs, key, text), "shard-sizes")
    store_map(deal_slots(slot_totals(sized), shards), map_folder, 1)
    return place_rows(sized, read_map(docs.sparkSession, map_folder, 1))
