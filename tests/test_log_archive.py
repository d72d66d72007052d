"""The archived log: any split into runs and any order of arrival give the same archive."""

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from rowtide.entities import ENTITIES
from rowtide.plans.serving import serving_rows, start_all
from rowtide.plans.upkeep import ARCHIVED_DAYS_SQL, archive_log
from rowtide.sources.messages import MESSAGE_SCHEMA
from rowtide.streaming.replicate import await_all
from tests.builders import message, messages_df
from tests.compare import duck_connection, duck_rows, spark_rows
from tests.conftest import data_dir

SMALL = data_dir("sf0.001")


def _folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_an_archive_in_runs_serves_what_the_log_serves(spark):
    root = _folder()
    log = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{SMALL}/change_messages.parquet")
    later = F.col("offset") % 2 == 0
    for part, rows in enumerate((log.filter(later), log.filter(~later).unionByName(log.filter(later).filter("partition = 1")))):
        rows.write.parquet(f"{root}/landing/part={part}")
        archive = archive_log(spark, f"{root}/landing/*/*.parquet", root)
    assert spark_rows(archive.contents()) == duck_rows(duck_connection(SMALL, ["change_messages"]), ARCHIVED_DAYS_SQL)
    columns = MESSAGE_SCHEMA.fieldNames()
    assert spark_rows(archive.read().select(*columns)) == spark_rows(log.distinct().select(*columns))
    tables, queries = start_all(spark, archive.stream(), f"{root}/served")
    await_all(queries)
    for e in ENTITIES.values():
        assert spark_rows(tables[e.name].read()) == spark_rows(serving_rows(spark, SMALL, e))


def test_a_batch_written_but_not_committed_is_not_archived_twice(spark):
    root = _folder()
    rows = [message("{bad", 1, topic="a b/c=%"), message(None, 1), message("", 90_000), message("", 90_000)]
    messages_df(spark, rows).write.parquet(f"{root}/landing/a")
    before = spark_rows(archive_log(spark, f"{root}/landing/*/*.parquet", root).contents())
    assert len(before) == 3
    Path(f"{root}/checkpoints/archive/commits/0").unlink()
    Path(f"{root}/checkpoints/archive/commits/.0.crc").unlink(missing_ok=True)
    assert spark_rows(archive_log(spark, f"{root}/landing/*/*.parquet", root).contents()) == before
