"""Loading bundles into staging as they land, in bounded restartable runs.

Landed bundle files are read as a file stream; each micro-batch is one load
of a :class:`~rowtide.sources.staging_log.StagingLog`, so it writes only its own
rows and readers see them in all four tables together.  The stream's checkpoint
records which files each batch consumed.  A batch that failed after writing is
loaded again under the same number, and readers take only one attempt of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rowtide.entities import ENTITIES
from rowtide.sources.messages import MAX_FILE_AGE
from rowtide.sources.staging_log import StagingLog
from rowtide.streaming.replicate import run_id_for


class StagingVersions:
    """The four staging tables as loaded by one ingest stream, from the tables at the paths ``initial``."""

    def __init__(self, spark: SparkSession, root: str, initial: dict[str, str], checkpoint: str):
        self.checkpoint = checkpoint
        base = {name: spark.read.schema(e.staging_schema()).parquet(initial[name]) for name, e in ENTITIES.items()}
        # Load numbers are batch ids, which belong to one checkpoint.
        self.log = StagingLog(spark, f"{root.rstrip('/')}/run={run_id_for(checkpoint)}", base)

    def read_latest(self, table: str) -> DataFrame:
        """One table after all batches that are complete."""
        return self.log.read(table)

    def start(self, bundles: DataFrame) -> StreamingQuery:
        return (
            bundles.writeStream.foreachBatch(self.log.load)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )


def bundle_stream(
    spark: SparkSession, landing: str, schema: T.StructType, max_files_per_trigger: int | None = 1
) -> DataFrame:
    """Landed bundle files as a stream, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing)

