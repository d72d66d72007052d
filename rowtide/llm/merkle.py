"""A Merkle tree over the rows of a table, so that one digest vouches for all of them.

Each row is hashed to a leaf.  Within a group the leaves stand in key order, and
runs of FANOUT neighbours are hashed to their parent until one node is left, the
group's root.  The groups' roots form a tree of the same kind above them.

A level is built by a pivot: conditional aggregates put the digests of a
parent's children side by side, one column per slot.  All columns joined are
hashed to the parent; all but a child's own are its siblings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowtide.llm.tables import keep

FANOUT = 8
_SLOTS = [f"slot_{i}" for i in range(FANOUT)]
_ABOVE = [f"above_{i}" for i in range(FANOUT)]
# A proof lists, for each level from a leaf to the root, the digests beside it.
_PROOF = "array<struct<before:string,after:string>>"


def digest(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of a text in UTF-8."""
    return F.sha2(F.encode(text, "UTF-8"), 256)


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as its number of bytes, a colon and its text, or ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _numbered(nodes: DataFrame) -> DataFrame:
    """``nodes`` with their ``place`` in the ``family``, from 0 in order of ``key``, and its ``size``.

    Rows are dealt to tasks by ranges and counted there, so a family that holds
    most rows is spread like any other.  Equal keys stand in order of ``digest``.
    """
    order = ["family", "key", "digest"]
    ranged = nodes.repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = keep(ranged.withColumn("at", F.monotonically_increasing_id()), "ordered-nodes")
    ranged = ranged.withColumn("task", F.shiftright("at", 33))
    runs = ranged.groupBy("family", "task").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    family = Window.partitionBy("family")
    earlier = F.sum("n").over(family.orderBy("task")) - F.col("n")
    runs = runs.select("family", "task", F.sum("n").over(family).alias("size"), (earlier - F.col("first")).alias("shift"))
    return ranged.join(runs, ["family", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: each parent's ``digest``, with those of its children in the slot columns.

    A family's last node moves up as it is.
    """
    own = F.col("place") % FANOUT
    slots = [F.max(F.when(own == i, F.col("digest"))).alias(name) for i, name in enumerate(_SLOTS)]
    pivoted = nodes.groupBy("family", "size", F.expr(f"place div {FANOUT}").alias("place")).agg(*slots)
    joined = F.when(F.col("size") > 1, digest(F.concat_ws("", *_SLOTS))).otherwise(F.col(_SLOTS[0]))
    return pivoted.withColumn("digest", joined).withColumn("size", F.ceil(F.col("size") / FANOUT).cast("long"))


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """``leaves`` and the levels above them, up to one node per family."""
    levels, widest = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while widest > 1:
        levels.append(keep(_parents(levels[-1]), "tree-level"))
        widest = -(-widest // FANOUT)
    return levels


def _with_proofs(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their ``proof`` and the other columns of ``tops``, which has one row per family.

    Proofs are handed down: a node's is its siblings and then its parent's
    proof.  Each level is an eighth of the one below, so the long rows are few.
    """
    carried = [c for c in tops.columns if c != "family"]
    nodes = levels[-1].join(tops, "family")
    own = F.col("place") % FANOUT
    siblings = F.struct(
        F.concat_ws("", *[F.when(own > i, F.col(c)) for i, c in enumerate(_ABOVE)]).alias("before"),
        F.concat_ws("", *[F.when(own < i, F.col(c)) for i, c in enumerate(_ABOVE)]).alias("after"),
    )
    for below in reversed(levels[:-1]):
        slots = [F.col(s).alias(a) for s, a in zip(_SLOTS, _ABOVE, strict=True)]
        parents = nodes.select("family", F.col("place").alias("parent"), *carried, *slots)
        joined = below.withColumn("parent", F.expr(f"place div {FANOUT}")).join(parents, ["family", "parent"])
        proof = F.when(F.col("size") > 1, F.concat(F.array(siblings), F.col("proof"))).otherwise(F.col("proof"))
        nodes = joined.withColumn("proof", proof).drop("parent", *_ABOVE)
    return nodes


def prove(docs: DataFrame, columns: Sequence[str], key: str = "doc_id", group: str = "lang", extra: Sequence[str] = ()) -> DataFrame:
    """Leaf, roots and proof of every row: ``key``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``extra``.

    ``columns`` are hashed into the leaf.  Each ``group`` has a subroot; groups
    stand in order below the root, NULL first.  A NULL key comes first in its
    group, rows that repeat a key follow each other, and equal rows have equal
    leaves with a place each.  An empty table has no root and gives no rows.
    """
    family = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = docs.select(
        family.alias("family"),
        F.col(key).alias("key"),
        row_digest([F.col(c) for c in columns]).alias("digest"),
        *([F.struct(*extra).alias("extra")] if extra else []),
    )
    groups = _levels(_numbered(keep(leaves, "leaves")))
    subroots = groups[-1].select(F.lit("").alias("family"), F.col("family").alias("key"), "digest")
    top = _levels(_numbered(subroots))
    root = top[-1].select("family", F.lit(None).cast(_PROOF).alias("proof"), F.col("digest").alias("root"))
    root = root.withColumn("proof", F.coalesce("proof", F.array().cast(_PROOF)))
    tops = _with_proofs(top, root).select(F.col("key").alias("family"), "proof", "root", F.col("digest").alias("subroot"))
    return _with_proofs(groups, keep(tops, "subroots")).select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "proof", *[F.col(f"extra.{c}").alias(c) for c in extra]
    )


def folded(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf and its proof lead to; equal to the real one only for an unchanged row."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda own, level: digest(F.concat(level["before"], own, level["after"])))


def siblings_text(proof: str | Column) -> Column:
    """All digests of a proof in one text, level by level, left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), "")
