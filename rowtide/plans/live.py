"""Jobs that follow the change log and keep something outside the serving tables up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rowtide.entities import ENTITIES, LOCATIONS, PURCHASES
from rowtide.operators import envelope, undeclared
from rowtide.plans import duck
from rowtide.plans.common import DATABASE, PREFIX, messages_path, topic_of, work_dir
from rowtide.plans.serving import LATEST_LOCATIONS_SQL, LATEST_PURCHASES_SQL
from rowtide.session import configure
from rowtide.sources.keyed_table import KeyedTable
from rowtide.sources.messages import message_stream, topic_filter
from rowtide.streaming.country_sales import CountrySales
from rowtide.streaming.replicate import await_all, serving_events, start_replication
from rowtide.streaming.store_sink import FileStore, Store, start_store_replication


def _log(spark: SparkSession, source: str | DataFrame, max_files: int | None = None) -> DataFrame:
    """``source`` itself if it is a stream of messages, else the landed log at that path as a stream."""
    configure(spark)
    return message_stream(spark, source, max_files) if isinstance(source, str) else source


def start_into_store(
    spark: SparkSession,
    source: str | DataFrame,
    store: Store,
    checkpoints: str,
    prefix: str = PREFIX,
    database: str = DATABASE,
    every: str | None = None,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Start a stream per entity into ``store``; :func:`await_all` stops all of them if one fails.

    ``source`` is a stream of messages or the path of a landed log, of which
    ``max_files_per_trigger`` files at most go into a batch.  With ``every``
    the streams run until they are stopped.
    """
    queries: list[StreamingQuery] = []
    try:
        for e in ENTITIES.values():
            messages = topic_filter(_log(spark, source, max_files_per_trigger), e.topic(prefix, database))
            queries.append(start_store_replication(serving_events(messages, e), e, store, f"{checkpoints}/{e.name}", every))
    except BaseException:
        for query in queries:
            query.stop()
        raise
    return queries


def replicate_into_store(spark: SparkSession, tables_dir: str, work: str | None = None, store: Store | None = None) -> DataFrame:
    """Replicate all four change topics into an external keyed store; returns the store's purchases.

    Without a ``store`` the rows go to a :class:`FileStore` in the work folder.
    """
    root = work_dir(spark, "into-store", work)
    store = store or FileStore(spark, f"{root}/store")
    await_all(start_into_store(spark, messages_path(tables_dir), store, f"{root}/checkpoints"))
    return store.read(PURCHASES)


def live_revenue_by_country(
    spark: SparkSession, tables_dir: str, work: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Purchases, buyers and revenue per buyer country, following corrected purchases and moving buyers."""
    dashboard = CountrySales(spark, f"{work_dir(spark, 'country-sales', work)}/dashboard")

    def rows(entity):
        log = _log(spark, messages_path(tables_dir), max_files_per_trigger)
        return envelope.after_images(topic_filter(log, topic_of(entity)), entity)

    await_all([dashboard.start_purchases(rows(PURCHASES))])
    await_all([dashboard.start_countries(rows(LOCATIONS))])
    return dashboard.read()


def replicate_topics(
    spark: SparkSession,
    source: str | DataFrame,
    prefix: str,
    root: str,
    keys: dict[str, str],
    default_key: str,
    every: str | None = None,
    max_files_per_trigger: int | None = None,
) -> tuple[KeyedTable, StreamingQuery]:
    """Start the replication of every topic whose name starts with ``prefix``, without row schemas.

    The table has a row per topic and key (``id``) with the ``fields`` of the
    latest after-image.  ``keys`` names the key field of single topics.
    """
    log = _log(spark, source, max_files_per_trigger)
    rows = undeclared.keyed_fields(log.filter(log["topic"].startswith(prefix)), keys, default_key)
    table = KeyedTable(spark, f"{root}/serving/topics", "id", rows.select("id", "offset", "fields").schema)
    return table, start_replication(rows, table, f"{root}/checkpoints/topics", available_now=every is None, processing_time=every)


def replicate_topic_as(
    spark: SparkSession, source: str | DataFrame, topic: str, schema: T.StructType, key: str, root: str, every: str | None = None
) -> tuple[KeyedTable, StreamingQuery]:
    """Start the replication of one topic into a table with the columns of ``schema``, a row schema of the caller's."""
    rows = undeclared.declared_rows(topic_filter(_log(spark, source), topic), schema, key)
    table = KeyedTable(spark, f"{root}/serving/{topic}", key, schema)
    return table, start_replication(rows, table, f"{root}/checkpoints/{topic}", available_now=every is None, processing_time=every)


def replicate_undeclared_topics(spark: SparkSession, tables_dir: str, work: str | None = None, prefix: str = f"{PREFIX}.") -> DataFrame:
    """The latest after-image of every key in every topic under ``prefix``, all its fields listed by name."""
    root = work_dir(spark, "undeclared-topics", work)
    table, query = replicate_topics(spark, messages_path(tables_dir), prefix, root, {topic_of(PURCHASES): PURCHASES.key}, "user_id")
    await_all([query])
    return table.read().select("id.topic", "id.entity_key", "offset", "fields")


# What these jobs return, stated in DuckDB SQL over the landed tables.
REVENUE_BY_COUNTRY_SQL = f"""
SELECT l.country, count(*) AS purchases, count(DISTINCT p.user_id) AS buyers, CAST(sum(CAST(p.total AS DECIMAL(20,2))) AS DOUBLE) AS revenue
FROM ({LATEST_PURCHASES_SQL}) p LEFT JOIN ({LATEST_LOCATIONS_SQL}) l ON l.user_id = p.user_id GROUP BY l.country
"""
_UNDECLARED = """
SELECT topic, "offset", coalesce(v->'$.payload.after', v->'$.after') AS a
FROM (SELECT topic, "offset", CASE WHEN json_valid(try(decode(value))) THEN try(decode(value))::JSON END AS v
      FROM change_messages WHERE starts_with(topic, 'src01.')) m
"""
LATEST_FIELDS_SQL = f"""
SELECT topic, entity_key, "offset",
       list_transform(list_sort(json_keys(a)), lambda k: {{'name': k, 'value': json_extract_string(a, '$."' || k || '"')}}) AS fields
FROM (SELECT *, json_extract_string(a, CASE WHEN topic = '{duck.TOPIC_PREFIX}purchases' THEN '$.purchase_id' ELSE '$.user_id' END) AS entity_key
      FROM ({_UNDECLARED}) u WHERE json_type(a) = 'OBJECT') r
WHERE entity_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, entity_key ORDER BY "offset" DESC) = 1
"""
