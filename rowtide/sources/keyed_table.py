"""A keyed serving table kept as Parquet, written batch by batch.

There is no MERGE on plain Parquet, so a keyed upsert is kept the way a log
keeps it: every micro-batch is reduced to its latest row per key and written
to a folder of its own (a tag of the stream's checkpoint, the batch id and a
fresh attempt id), with the log position of each row.  The table's content
is the latest row per key over all folders.  Every stored row is a true
event at its log position, so a replayed batch, which reads the same offsets
and writes the same rows again, changes nothing, and neither does the
partial output of an attempt that died: the reduction absorbs repeats.
Nothing is overwritten, so readers never see a batch disappear, a write
costs only its batch, and a stream on a fresh checkpoint writes new folders.
Reads grow with the number of batches; compaction rewrites the content to a
new location.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from rowtide.operators.keyed import first_by_key, latest_by_key

ORDER = ("_offset", "_partition")
POSITION_FIELDS = [
    T.StructField("_offset", T.LongType()),
    T.StructField("_partition", T.IntegerType()),
    T.StructField("_deleted", T.BooleanType()),
]


class KeyedTable:
    """Latest-row-per-key table at ``path`` for rows with ``schema``.

    ``apply_deletes`` keeps delete markers through the reduction and hides a
    key whose latest event is a delete; otherwise deletes are never stored.
    ``keep`` chooses the row per key: ``"latest"`` (highest log position, a
    serving upsert) or ``"first"`` (lowest position, first-row-wins cleaning).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        schema: T.StructType,
        apply_deletes: bool = False,
        keep: str = "latest",
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.schema = schema
        self.apply_deletes = apply_deletes
        self.keep = keep

    @property
    def stored_schema(self) -> T.StructType:
        return T.StructType(list(self.schema.fields) + POSITION_FIELDS)

    def _reduce(self, rows: DataFrame) -> DataFrame:
        if self.keep == "first":
            return first_by_key(rows, self.key, ORDER)
        return latest_by_key(rows, self.key, ORDER)

    def stored_rows(self, events: DataFrame) -> DataFrame:
        """Events in stored form: the columns, log position and delete flag.

        ``events`` has the table's columns, ``offset`` and ``partition`` and,
        when deletes apply, ``deleted``.
        """
        deleted = F.col("deleted") if self.apply_deletes else F.lit(False)
        rows = events.select(
            *[F.col(f.name) for f in self.schema.fields],
            F.col("offset").alias("_offset"),
            F.col("partition").alias("_partition"),
            deleted.alias("_deleted"),
        )
        if not self.apply_deletes:
            rows = rows.filter(F.col(self.key).isNotNull())
        return rows

    def batch_path(self, run_id: str, batch_id: int) -> str:
        """A new folder for one attempt at writing batch ``batch_id``."""
        attempt = uuid.uuid4().hex[:12]
        return f"{self.path}/batches/run={run_id}/batch={batch_id:012d}/attempt={attempt}"

    def write_batch(self, events: DataFrame, run_id: str, batch_id: int) -> None:
        """Reduce one batch of events per key and write it to a new folder."""
        reduced = self._reduce(self.stored_rows(events))
        reduced.write.mode("errorifexists").parquet(self.batch_path(run_id, batch_id))

    def _all_rows(self) -> DataFrame:
        try:
            stored = (
                self.spark.read.schema(self.stored_schema)
                .option("recursiveFileLookup", "true")
                .parquet(f"{self.path}/batches")
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            stored = self.spark.createDataFrame([], self.stored_schema)
        return stored

    def last_position(self) -> int:
        """The highest log position stored, 0 for an empty table."""
        return self._all_rows().agg(F.coalesce(F.max("_offset"), F.lit(0))).first()[0]

    def current_rows(self) -> DataFrame:
        """The kept stored row per key (latest or first), position and delete flag kept."""
        return self._reduce(self._all_rows())

    def read(self) -> DataFrame:
        """The table's content: one row per key, table columns only."""
        rows = self.current_rows()
        if self.apply_deletes:
            rows = rows.filter(~F.col("_deleted"))
        return rows.select(*[f.name for f in self.schema.fields])

    def compact_to(self, new_path: str) -> "KeyedTable":
        """Rewrite the content into a single batch at ``new_path``.

        The old location is only read, never written, so readers keep seeing
        the full content there until they switch to the returned table.
        Delete markers are kept so a later replayed event cannot revive a key.
        """
        if new_path.rstrip("/") == self.path:
            raise ValueError("compaction must write to a new location")
        target = KeyedTable(self.spark, new_path, self.key, self.schema, self.apply_deletes, self.keep)
        self.current_rows().write.mode("errorifexists").parquet(target.batch_path("compacted", 0))
        return target

