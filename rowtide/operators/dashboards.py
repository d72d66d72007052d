"""Dashboards and audits over serving tables.

Each function takes serving-table DataFrames (one row per key, serving
types), so it runs the same over a keyed serving table, a compacted copy or
a batch recomputation.  Aggregations are partial before the shuffle, a hot
buyer included; rankings keep only their top rows on each side of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowtide.entities import USERS


def money_sum(column: str):
    """Exact sum of a money column held as double, returned as double.

    Served amounts come from cents, so summing them as decimals is exact and
    independent of the order rows arrive in; a double sum is not.
    """
    return F.sum(F.col(column).cast("decimal(20,2)")).cast("double")


def revenue_by_product(purchases: DataFrame) -> DataFrame:
    """Purchases, units and revenue per product name (NULL is a group)."""
    return purchases.groupBy("product").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum("total").alias("revenue"),
    )


def sales_cube(purchases: DataFrame, locations: DataFrame) -> DataFrame:
    """Totals for every subset of day, buyer country and product, named by ``level``.

    A NULL is a value like any other; ``level`` tells it from a column that the
    subset leaves out.
    """
    countries = locations.select("user_id", "country")
    rows = purchases.withColumn("day", F.to_date("timestamp")).join(countries, "user_id", "left")
    cube = rows.cube("day", "country", "product").agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in ("day", "country", "product")]).alias("level"),
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("user_id").alias("buyers"),
        F.sum("quantity").cast("bigint").alias("units"),
        money_sum("total").alias("revenue"),
    )
    level = F.when(F.col("level") == "", F.lit("all")).otherwise(F.col("level"))
    return cube.select(level.alias("level"), "day", "country", "product", "purchases", "buyers", "units", "revenue")


def users_by_country(locations: DataFrame) -> DataFrame:
    """Served users per country (NULL is a group)."""
    return locations.groupBy("country").agg(F.count(F.lit(1)).alias("users"))


def top_buyers(purchases: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` users by spend, NULL spend last, ties by user_id."""
    spend = (
        purchases.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("purchases"), money_sum("total").alias("spend"))
    )
    order = [F.desc_nulls_last("spend"), F.asc("user_id")]
    best = spend.orderBy(*order).limit(top)
    # The limit leaves at most ``top`` rows, so numbering them in one task is cheap.
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "user_id", "purchases", "spend"
    )


def value_quantiles(purchases: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of totals per product (rank error at most 1/accuracy)."""
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    return (
        purchases.filter(F.col("total").isNotNull())
        .groupBy("product")
        .agg(q.alias("_q"))
        .select("product", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def total_mismatch(purchases: DataFrame) -> DataFrame:
    """Purchases whose total is not unit price times quantity; reported, never corrected."""
    expected = F.col("unit_price") * F.col("quantity")
    complete = purchases.filter(
        F.col("unit_price").isNotNull() & F.col("quantity").isNotNull() & F.col("total").isNotNull()
    )
    return (
        complete.withColumn("expected_total", expected)
        .filter(F.abs(F.col("total") - F.col("expected_total")) >= 0.005)
        .select(
            "purchase_id",
            "unit_price",
            "quantity",
            "total",
            "expected_total",
            (F.col("total") - F.col("expected_total")).alias("difference"),
        )
    )


def orphans(purchases: DataFrame, users: DataFrame) -> DataFrame:
    """Purchases whose user_id is NULL or has no user row."""
    return purchases.select("purchase_id", "user_id").join(
        users.select("user_id"), "user_id", "left_anti"
    ).select("purchase_id", "user_id")


def profile_view(users: DataFrame, logins: DataFrame, locations: DataFrame) -> DataFrame:
    """One row per user with login and location fields; keys are unique per table."""
    u = users.select("user_id", "first_name", "last_name", "email", "nat")
    g = logins.select("user_id", "username")
    loc = locations.select("user_id", "city", "country", "postcode")
    return u.join(g, "user_id", "left").join(loc, "user_id", "left").select(
        "user_id", "first_name", "last_name", "email", "nat", "username", "city", "country", "postcode"
    )


def reconcile(serving: DataFrame, staging: DataFrame, key: str = "user_id", columns=None) -> DataFrame:
    """Compare two keyed tables column by column (NULL equals NULL).

    ``status`` is match, mismatch, only_serving or only_staging;
    ``diff_columns`` lists the differing columns, sorted, for a mismatch.
    """
    columns = list(columns or USERS.columns)
    others = [c for c in columns if c != key]
    s = serving.select(key, F.struct(*others).alias("_s"))
    t = staging.dropDuplicates([key]).select(key, F.struct(*others).alias("_t"))
    j = s.join(t, key, "full_outer")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(f"_s.{c}").eqNullSafe(F.col(f"_t.{c}")), F.lit(c)) for c in sorted(others)])
    )
    status = (
        F.when(F.col("_t").isNull(), F.lit("only_serving"))
        .when(F.col("_s").isNull(), F.lit("only_staging"))
        .when(F.size(diffs) > 0, F.lit("mismatch"))
        .otherwise(F.lit("match"))
    )
    return j.select(key, status.alias("status"), F.when(status == "mismatch", diffs).alias("diff_columns"))
