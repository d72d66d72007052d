"""From landed API replies and purchase requests to conformed staging rows.

Replies are parsed with a declared profile schema; a failed reply becomes a
reject row with a reason instead of an error.  Purchases are priced from the
product catalog and paired with the latest profile of their user to form
bundles.  A bundle is split into one row per staging table, and each row is
checked against the staging table's rules; the reasons a bundle breaks are
collected in one pass so that a bad bundle can be refused whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowtide.entities import ENTITIES, MONEY, EntitySpec
from rowtide.functions.wire import MAX_CENTS, is_decimal, is_json, iso_time, money_from_text, round_to_second
from rowtide.operators.keyed import latest_by_key


def _s(*names):
    return [T.StructField(n, T.StringType()) for n in names]


PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("gender", T.StringType()),
        T.StructField("name", T.StructType(_s("title", "first", "last"))),
        T.StructField(
            "location",
            T.StructType(
                [
                    T.StructField("street", T.StructType(_s("number", "name"))),
                    *_s("city", "state", "country", "postcode"),
                    T.StructField("coordinates", T.StructType(_s("latitude", "longitude"))),
                    T.StructField("timezone", T.StructType(_s("offset", "description"))),
                ]
            ),
        ),
        T.StructField("email", T.StringType()),
        T.StructField(
            "login", T.StructType(_s("uuid", "username", "password", "salt", "md5", "sha1", "sha256"))
        ),
        T.StructField(
            "dob", T.StructType([T.StructField("date", T.StringType()), T.StructField("age", T.IntegerType())])
        ),
        T.StructField(
            "registered",
            T.StructType([T.StructField("date", T.StringType()), T.StructField("age", T.IntegerType())]),
        ),
        *_s("phone", "cell", "nat"),
    ]
)
# Results stay text here: only the first one counts, whatever the others are.
REPLY_SCHEMA = T.StructType([T.StructField("results", T.ArrayType(T.StringType()))])

# Flat profile columns in output order, with their path in the profile.
PROFILE_COLUMNS = [
    (f.name, f.path)
    for f in ENTITIES["users"].fields
] + [(f.name, f.path) for f in ENTITIES["logins"].fields[1:]] + [
    (f.name, f.path) for f in ENTITIES["locations"].fields[1:]
]


def scan_replies(responses: DataFrame) -> DataFrame:
    """Every landed reply with ``reason`` (NULL when usable) and ``profile``.

    ``reason`` is 'http_status' for a status other than 200, 'malformed' for a
    NULL or invalid JSON body, and 'no_results' when ``results`` is missing,
    not an array or empty.  ``profile`` is ``results[0]``.
    """
    parsed = F.from_json(F.col("body"), REPLY_SCHEMA)
    scanned = responses.select(
        "seq", "status", F.col("body"), F.inline(F.array(F.struct(parsed.alias("_reply"))))
    )
    results = F.col("_reply.results")
    reason = (
        F.when(F.col("status").isNull() | (F.col("status") != 200), F.lit("http_status"))
        .when(~is_json("body"), F.lit("malformed"))
        .when(results.isNull() | (F.size(results) < 1), F.lit("no_results"))
    )
    return scanned.select(
        "seq", "status", reason.alias("reason"), F.from_json(F.get(results, 0), PROFILE_SCHEMA).alias("profile")
    )


def flat_profiles(scanned: DataFrame) -> DataFrame:
    """Usable replies as flat profile rows: ``seq`` and the 29 profile columns."""
    return scanned.filter(F.col("reason").isNull()).select(
        "seq", *[F.col(f"profile.{path}").alias(name) for name, path in PROFILE_COLUMNS]
    )


def reply_rejects(scanned: DataFrame) -> DataFrame:
    """Replies that yield no profile: ``seq, status, reason``."""
    return scanned.filter(F.col("reason").isNotNull()).select("seq", "status", "reason")


def latest_profiles(scanned: DataFrame) -> DataFrame:
    """One usable profile per user key, the one with the highest ``seq``.

    Profiles without a key are unusable and dropped.
    """
    usable = scanned.filter(F.col("reason").isNull()).select(
        F.col("profile.login.uuid").alias("user_id"), F.col("seq").alias("profile_seq"), "profile"
    )
    return latest_by_key(usable.filter(F.col("user_id").isNotNull()), "user_id", ("profile_seq",))


def price_requests(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Price every request from the catalog, matching product names exactly.

    ``unit_price`` is the catalog price; ``total = unit_price * quantity`` as
    decimal(10,2), NULL when it does not fit.  Unknown or unpriced products
    give NULL amounts.  ``timestamp`` is ``requested_at`` read as naive UTC.
    The catalog is joined on its name; Spark broadcasts it while its measured
    size stays under the broadcast threshold and shuffles otherwise.
    """
    prices = catalog.select(F.col("product").alias("_product"), F.col("price").alias("_price"))
    joined = requests.join(prices, requests["product"] == prices["_product"], "left")
    total = (F.col("_price") * F.col("quantity").cast("decimal(10,0)")).try_cast(MONEY)
    return joined.select(
        "purchase_id",
        "user_id",
        "product",
        F.col("_price").cast(MONEY).alias("unit_price"),
        "quantity",
        total.alias("total"),
        iso_time(F.col("requested_at")).alias("timestamp"),
    )


def pair_with_profiles(priced: DataFrame, profiles: DataFrame) -> DataFrame:
    """Purchases with the latest profile of their user; unmatched purchases drop.

    ``profiles`` has one row per ``user_id`` (see :func:`latest_profiles`), so a
    purchase never yields two bundles.  A hot user's purchases are spread by
    adaptive execution's skew-join split.
    """
    return priced.join(profiles, "user_id", "inner")


# Bundles -------------------------------------------------------------------


def normalize(bundles: DataFrame, entity: EntitySpec) -> DataFrame:
    """The rows of one staging table from landed bundles, values as landed.

    One row per bundle, ``seq`` kept; a NULL struct on a path gives NULL.
    """
    return bundles.select(
        "seq", *[F.col(f"{entity.root}.{f.path}").alias(f.name) for f in entity.fields]
    )


def _rule(entity: EntitySpec, column: str, rule: str, broken: Column) -> Column:
    return F.when(broken, F.lit(f"{entity.name}.{column}:{rule}"))


def staging_checks(entity: EntitySpec, prefix: str = "") -> tuple[list[Column], dict[str, Column]]:
    """Rule checks and conformed values for the landed columns of ``entity``.

    Returns the list of reason expressions (NULL when the rule holds) and the
    conformed value of every column.  ``prefix`` addresses the landed columns
    (for example ``"purchase."`` inside a bundle).
    """
    reasons: list[Column] = []
    values: dict[str, Column] = {}
    for f in entity.fields:
        c = F.col(f"{prefix}{f.path if prefix else f.name}")
        if f.name == entity.key:
            reasons.append(_rule(entity, f.name, "null_key", c.isNull()))
        if f.width is not None:
            reasons.append(_rule(entity, f.name, "too_long", F.char_length(c) > f.width))
            values[f.name] = c
        elif f.kind == "number":
            text = c.cast("string")
            as_int = F.when(text.rlike(r"^-?\d+\z"), text.try_cast("int"))
            reasons.append(_rule(entity, f.name, "not_integer", c.isNotNull() & as_int.isNull()))
            values[f.name] = as_int
        elif f.kind == "money":
            rounded = money_from_text(c)
            reasons.append(_rule(entity, f.name, "not_number", ~is_decimal(c)))
            reasons.append(
                _rule(
                    entity,
                    f.name,
                    "out_of_range",
                    is_decimal(c) & (rounded.isNull() | (F.abs(rounded) > F.lit(MAX_CENTS / 100).cast("decimal(12,2)"))),
                )
            )
            values[f.name] = rounded.try_cast(MONEY)
        elif f.kind == "time":
            parsed = iso_time(c)
            reasons.append(_rule(entity, f.name, "bad_time", c.isNotNull() & parsed.isNull()))
            values[f.name] = round_to_second(parsed)
        else:
            values[f.name] = c
    return reasons, values


def conform(rows: DataFrame, entity: EntitySpec) -> DataFrame:
    """Rows of one staging table that satisfy its rules, with staging types."""
    reasons, values = staging_checks(entity)
    broken = F.array_compact(F.array(*reasons))
    return rows.filter(F.size(broken) == 0).select(
        "seq", *[values[c].alias(c) for c in entity.columns]
    )


def bundle_checks(bundles: DataFrame, entities=None) -> DataFrame:
    """Every bundle with ``reasons`` (sorted distinct broken rules) and the
    conformed row of each staging table as a struct named after the table.

    One pass over the bundles computes all four tables' checks, so a bundle
    is accepted or refused as a whole.
    """
    entities = list(entities or ENTITIES.values())
    all_reasons: list[Column] = []
    rows = []
    for e in entities:
        reasons, values = staging_checks(e, prefix=f"{e.root}.")
        all_reasons.extend(reasons)
        rows.append(F.struct(*[values[c].alias(c) for c in e.columns]).alias(e.name))
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*all_reasons))))
    return bundles.select("seq", reasons.alias("reasons"), *rows)


def bundle_rejects(checked: DataFrame) -> DataFrame:
    """Bundles breaking at least one staging rule: ``seq, reasons``."""
    return checked.filter(F.size("reasons") > 0).select("seq", "reasons")


def accepted_rows(checked: DataFrame, entity: EntitySpec) -> DataFrame:
    """Conformed rows of one table from the bundles that break no rule."""
    return checked.filter(F.size("reasons") == 0).select("seq", f"{entity.name}.*")
