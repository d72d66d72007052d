"""Versioned staging tables: each load writes a complete new version.

There is no MERGE on plain Parquet and the four staging tables must change
together, so a load reads the current version of every table and writes the
next version of all four to a new folder, never the one it reads.  Readers
pick the newest complete version (see :mod:`rowtide.sources.versions`), so a
bundle's four rows become visible together or not at all.  This is for jobs that
need whole versions, to compare them; :mod:`rowtide.sources.staging_log` loads
without rewriting.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.entities import ENTITIES
from rowtide.operators import ingest
from rowtide.operators.upsert import partial_upsert
from rowtide.session import configure


def load_bundles(
    spark: SparkSession,
    bundles: DataFrame,
    current: dict[str, DataFrame],
    target: str,
    broadcast_keys_up_to: int | None = 100_000,
) -> dict[str, str]:
    """Load ``bundles`` into the four staging tables; write the new version to ``target``.

    Each bundle is checked whole: if any of its four rows breaks a staging
    rule it goes to ``target/rejects`` with the reasons and no table gets any
    of its rows.  Accepted rows are upserted in ``seq`` order, each table
    changing only its update column on a key conflict.  ``current`` maps
    table names to their current version; ``target`` must be a new location.
    A load touching at most ``broadcast_keys_up_to`` keys of a table leaves
    that table's other rows unshuffled (see :func:`partial_upsert`).  Staging
    keys have 100 characters at most, so by default under 40 MB are broadcast.
    Returns the paths written, by table name.
    """
    configure(spark)
    checked_path = f"{target}/_checked"
    # The checks run once; the four upserts and the rejects read the result.
    ingest.bundle_checks(bundles).write.mode("overwrite").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    paths = {e.name: f"{target}/{e.name}" for e in ENTITIES.values()}
    # One small job counts the keys each table receives, for the broadcast check.
    accepted = checked.filter(F.size("reasons") == 0)
    counts = accepted.agg(
        *[F.count_distinct(F.col(f"{e.name}.{e.key}")).alias(e.name) for e in ENTITIES.values()]
    ).first()

    def write(e) -> None:
        incoming = ingest.accepted_rows(checked, e)
        table = partial_upsert(
            current[e.name],
            incoming,
            e.key,
            e.update_column,
            ("seq",),
            broadcast_keys_up_to=broadcast_keys_up_to,
            incoming_keys=counts[e.name],
        )
        table.write.mode("overwrite").parquet(paths[e.name])

    # The four tables are independent jobs; submitting them together lets the
    # scheduler fill idle cores with tasks of the others.
    def write_rejects() -> None:
        ingest.bundle_rejects(checked).write.mode("overwrite").parquet(f"{target}/rejects")

    with ThreadPoolExecutor(max_workers=len(paths) + 1) as pool:
        jobs = [pool.submit(write, e) for e in ENTITIES.values()] + [pool.submit(write_rejects)]
        for done in jobs:
            done.result()
    return paths
