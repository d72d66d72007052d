"""Virtual-slot sharding: sizes, places and edits of the map."""

import tempfile
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from rowtide.llm import shards
from tests.llm.builders import DOCS, docs


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_every_row_has_one_place_and_shards_are_even(spark):
    texts = [None, "", "é"] + ["text %d " % i * (1 + i % 17) for i in range(3000)]
    table = docs(spark, texts).unionByName(docs(spark, ["k"] * 40).withColumn("doc_id", F.lit(None).cast("long")))
    rows = shards.shard_documents(table.withColumn("shard", F.lit("clash")), 8, _folder()).collect()
    assert len(rows) == len(texts) + 40
    held, places = defaultdict(int), defaultdict(list)
    for r in rows:
        held[r.shard] += r["size"]
        places[r.shard].append(r.slot)
        if r.doc_id is not None:
            body = (texts[r.doc_id] or "").encode()
            assert (r["size"], r.text_crc32) == (len(body) + 8, zlib.crc32(body))
    assert sorted(held) == list(range(8)) and max(held.values()) - min(held.values()) < 0.01 * sum(held.values()) / 8
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_growing_moves_slots_only_from_full_shards(spark):
    sized = shards.row_sizes(docs(spark, ["some text"] * 5000), slots=512)
    totals = shards.slot_totals(sized)
    before = shards.deal_slots(totals, 4)
    after = shards.deal_slots(totals, 5, before)
    old = {r.virtual_slot: r.shard for r in before.collect()}
    new = {r.virtual_slot: r for r in after.collect()}
    assert set(old) == set(new)
    moved = sum(new[s].n_bytes for s in old if new[s].shard != old[s])
    total = sum(r.n_bytes for r in new.values())
    assert 0.15 * total < moved < 0.25 * total


def test_shards_are_written_and_empty_tables_pass(spark):
    table, folder = docs(spark), _folder()
    placed = shards.shard_documents(table, 3, folder)
    shards.write_shards(table, shards.read_map(spark, folder, 1), f"{folder}-files")
    files = {(r.doc_id, r.shard) for r in spark.read.parquet(f"{folder}-files").collect()}
    assert files == {(r.doc_id, r.shard) for r in placed.collect()}
    assert shards.shard_documents(spark.createDataFrame([], DOCS), 3, _folder()).collect() == []
