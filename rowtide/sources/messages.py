"""Change topics as DataFrames with the columns of Spark's Kafka source.

A topic is read either from a broker (``format("kafka")``, which needs the
Kafka connector on the classpath) or from a message table landed as Parquet
files with the same seven columns.  Both give the same schema, so every
decoder downstream works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)


def _stream_path(path: str) -> str:
    """A file stream needs a directory or a glob; a single file becomes a glob."""
    if path.endswith(".parquet") and not any(ch in path for ch in "*?["):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """The whole message table at ``path`` as a batch DataFrame."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def topic_filter(messages: DataFrame, topics) -> DataFrame:
    """Rows of one topic or a list of topics, compared exactly.

    The filter reaches the Parquet scan as a pushed predicate.
    """
    if isinstance(topics, str):
        return messages.filter(F.col("topic") == F.lit(topics))
    return messages.filter(F.col("topic").isin(list(topics)))


# A file stream ignores files older than this, counted from the newest one it has
# seen.  Late files must be read however old their dates are.
MAX_FILE_AGE = "36500d"


def message_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The message table as a stream from its earliest file.

    Files are taken oldest first; ``max_files_per_trigger`` bounds a
    micro-batch so that a large backlog is drained in several batches.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", "false").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_path(path))


def topic_stream(
    spark: SparkSession,
    path: str,
    topic: str,
    max_files_per_trigger: int | None = None,
    partitioned_by_topic: bool = False,
) -> DataFrame:
    """One topic of a landed message table as a stream from its earliest offset.

    With ``partitioned_by_topic`` the log is landed as ``<path>/topic=<name>/``
    folders, and the stream lists and reads only the topic's own folder.
    """
    if partitioned_by_topic:
        reader = spark.readStream.schema(
            T.StructType([f for f in MESSAGE_SCHEMA.fields if f.name != "topic"])
        ).option("latestFirst", "false").option("maxFileAge", MAX_FILE_AGE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(f"{path.rstrip('/')}/topic={topic}").select(
            "key", "value", F.lit(topic).alias("topic"), "partition", "offset", "timestamp", "timestampType"
        )
    return topic_filter(message_stream(spark, path, max_files_per_trigger), topic)


def land_by_topic(messages: DataFrame, path: str) -> None:
    """Append messages to a log folder partitioned by topic (see :func:`topic_stream`)."""
    messages.write.mode("append").partitionBy("topic").parquet(path)


def kafka_topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    max_offsets_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """One topic from a Kafka broker, from the earliest offset.

    Needs the spark-sql-kafka connector; the columns equal ``MESSAGE_SCHEMA``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*MESSAGE_SCHEMA.fieldNames())
