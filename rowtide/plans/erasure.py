"""Forgetting users who were deleted at the source."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rowtide.entities import ENTITIES, PURCHASES, USERS
from rowtide.operators import erasure
from rowtide.plans import duck
from rowtide.plans.common import entity_messages, messages, topic_of, work_dir
from rowtide.plans.serving import serving_rows
from rowtide.sources.versions import publish_version, visible_version


def forget_deleted_users(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Erase users deleted at the source from the log and the serving tables; returns the log positions touched.

    The cleaned log (``change_messages.parquet``) and the four serving tables that it
    gives are one new version below the work folder, which readers see once all
    of it is complete.  A further run on the folder cleans the last version.  The ids
    of forgotten users are written nowhere.  Older versions and the landed log
    still hold their data until whoever keeps them removes them.
    """
    root = work_dir(spark, "forget-users", work)
    last = visible_version(spark, root)
    number, source = (1, tables_dir) if last is None else (last[0] + 1, last[1])
    path = f"{root}/versions/{number:012d}/attempt={uuid.uuid4().hex[:12]}"
    log = messages(spark, source)
    gone = erasure.deleted_users(entity_messages(spark, source, USERS))
    found = erasure.erasures(log, gone, [topic_of(e) for e in ENTITIES.values()], topic_of(PURCHASES)).persist()
    try:
        found.drop("users").write.parquet(f"{path}/_actions")
        erasure.erased(log, found).write.parquet(f"{path}/change_messages.parquet")
    finally:
        found.unpersist()
    for e in ENTITIES.values():
        serving_rows(spark, path, e).write.parquet(f"{path}/{e.name}")
    publish_version(spark, root, number, path)
    return spark.read.parquet(f"{path}/_actions")


def _text(column: str) -> str:
    return f"CASE WHEN json_valid(try(decode({column}))) THEN try(decode({column})) END"


# The log positions touched, stated in DuckDB SQL over the landed tables.
ERASED_POSITIONS_SQL = f"""
WITH {duck.messages_cte(USERS)},
e AS (SELECT partition, "offset", json_extract_string(v, '$.payload.after.user_id') AS kept,
             CASE WHEN json_extract_string(v, '$.payload.op') = 'd' THEN json_extract_string(v, '$.payload.before.user_id') END AS gone FROM m),
u AS (SELECT coalesce(kept, gone) AS user_id, kept IS NULL AS deleted FROM e WHERE coalesce(kept, gone) IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY coalesce(kept, gone) ORDER BY "offset" DESC, partition DESC) = 1),
t AS (SELECT DISTINCT topic, partition, "offset", {_text("key")} AS k, {_text("value")} AS v, value IS NOT NULL AS sent FROM change_messages),
i AS (SELECT topic, partition, "offset", sent AND v IS NULL AND topic IN ({", ".join(f"'{topic_of(e)}'" for e in ENTITIES.values())}) AS broken,
             [json_extract_string(k, '$.payload.user_id'), json_extract_string(v, '$.payload.before.user_id'), json_extract_string(v, '$.payload.after.user_id'),
              json_extract_string(v, '$.before.user_id'), json_extract_string(v, '$.after.user_id')] AS users FROM t)
SELECT topic, partition, "offset", CASE WHEN topic = '{topic_of(PURCHASES)}' AND NOT broken THEN 'redact' ELSE 'remove' END AS action
FROM i WHERE broken OR list_has_any(users, (SELECT list(user_id) FROM u WHERE deleted))
"""
