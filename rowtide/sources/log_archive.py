"""The change log archived by topic and day, readable in place of the log.

A message's place in the archive follows from its log time, so a position that is
delivered again is looked for only in the days of its batch.  That also makes
a batch safe to repeat after a failure: whatever it had written is left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rowtide.session import configure
from rowtide.sources.messages import MAX_FILE_AGE, MESSAGE_SCHEMA

POSITION = ["topic", "partition", "offset"]
ARCHIVE_SCHEMA = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("day", T.DateType())])


class LogArchive:
    """Messages below ``path`` in folders by topic and UTC day of log time, each log position once.

    One stream may write to an archive at a time; any number may read it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self.path = path.rstrip("/")

    def read(self) -> DataFrame:
        """All archived messages, with their ``day``."""
        try:
            return self.spark.read.schema(ARCHIVE_SCHEMA).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], ARCHIVE_SCHEMA)

    def stream(self) -> DataFrame:
        """The archive as a message stream, for the jobs that replicate a log."""
        reader = self.spark.readStream.schema(ARCHIVE_SCHEMA).option("latestFirst", "false").option("maxFileAge", MAX_FILE_AGE)
        return reader.parquet(self.path).select(*MESSAGE_SCHEMA.fieldNames())

    def add(self, messages: DataFrame) -> None:
        """Archive the ``messages`` whose log positions are not there yet."""
        dated = messages.withColumn("day", F.to_date("timestamp"))
        folders = [tuple(r) for r in dated.select("topic", "day").distinct().collect()]
        if not folders:
            return
        days_by_topic: dict[str, list] = {}
        for topic, day in folders:
            days_by_topic.setdefault(topic, []).append(day)
        # Literal folder names let the scan skip every other topic and day.
        touched = reduce(lambda a, b: a | b, [(F.col("topic") == t) & F.col("day").isin(days) for t, days in days_by_topic.items()])
        archived = self.read().filter(touched).select(*POSITION)
        new = dated.dropDuplicates(POSITION).join(archived, POSITION, "left_anti")
        # Few files per folder; a busy day is still split over several tasks.
        new.hint("rebalance", "topic", "day").write.mode("append").partitionBy("topic", "day").parquet(self.path)

    def start(self, messages: DataFrame, checkpoint: str) -> StreamingQuery:
        """Archive what has arrived on the stream ``messages`` since the last run on ``checkpoint``, and stop."""
        writer = messages.writeStream.foreachBatch(lambda batch, _: self.add(batch))
        return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()

    def contents(self) -> DataFrame:
        """Messages, offsets and bytes of every topic, partition and day archived."""
        size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
        return self.read().groupBy("topic", "partition", "day").agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.sum(size.cast("long")).alias("bytes"),
        )
