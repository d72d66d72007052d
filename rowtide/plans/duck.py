"""Building blocks for the DuckDB statements that state what some jobs return.

The statements read the landed tables as views named after them and decode
the feed with DuckDB's own JSON and base64 functions, independently of
Spark.  The tests run both and compare.
"""

from __future__ import annotations

from rowtide.entities import EntitySpec

TOPIC_PREFIX = "src01.profile_store."


def _path(field: str, image: str = "after") -> str:
    """JSON path of an image field; ``image`` may start with ``payload.`` or be top level."""
    prefix = image if image.startswith("$") else f"$.payload.{image}"
    return f"'{prefix}.{field}'"


def money(text_sql: str) -> str:
    """Base64 two's-complement cents to DOUBLE; NULL if undecodable or out of range."""
    b = f"try(from_base64({text_sql}))"
    h = f"hex({b})"
    n = f"octet_length({b})"
    unsigned = f"CAST(('0x' || {h})::UBIGINT AS HUGEINT)"
    signed = f"(CASE WHEN left({h}, 1) >= '8' THEN {unsigned} - (1::HUGEINT << (8 * {n})) ELSE {unsigned} END)"
    return (
        f"(CASE WHEN {n} BETWEEN 1 AND 8 AND abs({signed}) <= 9999999999 "
        f"THEN CAST(CAST({signed} AS DECIMAL(18,0)) / 100 AS DECIMAL(10,2)) END)"
    )


def json_int(v: str, path: str) -> str:
    return f"(CASE WHEN json_type({v}, {path}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string({v}, {path}) AS INTEGER) END)"


def json_long(v: str, path: str) -> str:
    return f"(CASE WHEN json_type({v}, {path}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string({v}, {path}) AS BIGINT) END)"


def after_column(entity: EntitySpec, name: str, v: str = "v", image: str = "after") -> str:
    """One after-image column in its serving type."""
    f = entity.field(name)
    p = _path(name, image)
    if f.kind == "int":
        return f"{json_int(v, p)} AS {name}"
    if f.kind == "number":
        return f"CAST({json_int(v, p)} AS VARCHAR) AS {name}"
    if f.kind == "money":
        return f"CAST({money(f'json_extract_string({v}, {p})')} AS DOUBLE) AS {name}"
    if f.kind == "time":
        return f"epoch_ms({json_long(v, p)}) AS \"{name}\""
    return f"json_extract_string({v}, {p}) AS {name}"


def messages_cte(entity: EntitySpec) -> str:
    """``m``: one row per message of the entity's topic with its text ``v`` (NULL unless valid JSON)."""
    return (
        "m AS (SELECT topic, partition, \"offset\", \"timestamp\" AS log_time, "
        "CASE WHEN json_valid(try(decode(value))) THEN try(decode(value)) END AS v "
        f"FROM change_messages WHERE topic = '{TOPIC_PREFIX}{entity.name}')"
    )


def after_images(entity: EntitySpec, condition: str = "TRUE") -> str:
    """After-images of counting messages with ``partition`` and ``offset``.

    ``condition`` further restricts the messages (columns of ``m``).
    """
    cols = ", ".join(after_column(entity, c) for c in entity.columns)
    return (
        f"WITH {messages_cte(entity)} "
        f"SELECT partition, \"offset\", {cols} FROM m "
        f"WHERE json_extract_string(v, {_path(entity.key)}) IS NOT NULL AND ({condition})"
    )


def quoted(columns) -> str:
    return ", ".join(f'"{c}"' for c in columns)


def latest(entity: EntitySpec) -> str:
    """The serving content: the highest-offset after-image per key."""
    return (
        f"SELECT {quoted(entity.columns)} FROM ({after_images(entity)}) a "
        f"QUALIFY row_number() OVER (PARTITION BY {entity.key} ORDER BY \"offset\" DESC, partition DESC) = 1"
    )


def first(entity: EntitySpec, required=(), with_position: bool = True) -> str:
    """The lowest-offset after-image per key among rows with the required columns."""
    cols = (["partition", "offset"] if with_position else []) + entity.columns
    where = " AND ".join(f"{c} IS NOT NULL" for c in required) or "TRUE"
    return (
        f"SELECT {quoted(cols)} FROM ({after_images(entity)}) a WHERE {where} "
        f"QUALIFY row_number() OVER (PARTITION BY {entity.key} ORDER BY \"offset\", partition) = 1"
    )


def feed_changes() -> str:
    """Counting changes of the four feed topics, each log position once.

    Columns: ``topic, partition, offset, log_time, op, ts_ms, entity_key``.
    """
    from rowtide.entities import ENTITIES

    parts = []
    for e in ENTITIES.values():
        parts.append(
            f"SELECT DISTINCT topic, partition, \"offset\", log_time, "
            f"json_extract_string(v, '$.payload.op') AS op, {json_long('v', chr(39) + '$.payload.ts_ms' + chr(39))} AS ts_ms, "
            f"json_extract_string(v, {_path(e.key)}) AS entity_key "
            f"FROM (WITH {messages_cte(e)} SELECT * FROM m) m "
            f"WHERE json_extract_string(v, {_path(e.key)}) IS NOT NULL"
        )
    return " UNION ALL ".join(f"({p})" for p in parts)


# Staging rules ----------------------------------------------------------------

ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?\z"
DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def _landed(entity: EntitySpec, name: str, in_bundle: bool) -> str:
    f = entity.field(name)
    if not in_bundle:
        return f'"{name}"'
    root = '"user"' if entity.root == "user" else "purchase"
    return root + "." + ".".join(f'"{p}"' for p in f.path.split("."))


def staging_rules(entity: EntitySpec, in_bundle: bool) -> tuple[list[str], dict[str, str]]:
    """Reason expressions (NULL when the rule holds) and conformed values, in DuckDB SQL."""
    reasons, values = [], {}
    for f in entity.fields:
        c = _landed(entity, f.name, in_bundle)
        tag = f"'{entity.name}.{f.name}:"
        if f.name == entity.key:
            reasons.append(f"CASE WHEN {c} IS NULL THEN {tag}null_key' END")
        if f.width is not None:
            reasons.append(f"CASE WHEN length({c}) > {f.width} THEN {tag}too_long' END")
            values[f.name] = c
        elif f.kind == "number":
            as_int = f"(CASE WHEN regexp_matches({c}, '^-?[0-9]+$') THEN TRY_CAST({c} AS INTEGER) END)"
            reasons.append(f"CASE WHEN {c} IS NOT NULL AND {as_int} IS NULL THEN {tag}not_integer' END")
            values[f.name] = as_int
        elif f.kind == "money":
            rounded = f"(CASE WHEN regexp_matches({c}, '{DECIMAL_TEXT}') THEN round(TRY_CAST({c} AS DECIMAL(38,12)), 2) END)"
            reasons.append(f"CASE WHEN {c} IS NOT NULL AND {rounded} IS NULL THEN {tag}not_number' END")
            reasons.append(f"CASE WHEN abs({rounded}) > 99999999.99 THEN {tag}out_of_range' END")
            values[f.name] = f"TRY_CAST({rounded} AS DECIMAL(10,2))"
        elif f.kind == "time":
            parsed = f"(CASE WHEN regexp_matches({c}, '{ISO_DATE_TIME}') THEN TRY_CAST({c} AS TIMESTAMP) END)"
            reasons.append(f"CASE WHEN {c} IS NOT NULL AND {parsed} IS NULL THEN {tag}bad_time' END")
            values[f.name] = f"date_trunc('second', {parsed} + INTERVAL 500 MILLISECOND)"
        else:
            values[f.name] = c
    return reasons, values


def normalized(entity: EntitySpec) -> str:
    """One row per bundle with the entity's landed columns."""
    cols = ", ".join(f"{_landed(entity, c, True)} AS \"{c}\"" for c in entity.columns)
    return f"SELECT seq, {cols} FROM bundles"


def conformed(entity: EntitySpec) -> str:
    """Rows of one staging table from bundles that pass its own rules."""
    reasons, values = staging_rules(entity, in_bundle=False)
    cols = ", ".join(f"{values[c]} AS \"{c}\"" for c in entity.columns)
    failed = " OR ".join(f"({r}) IS NOT NULL" for r in reasons)
    return f"SELECT seq, {cols} FROM ({normalized(entity)}) n WHERE NOT ({failed})"


def bundle_reasons() -> str:
    """Every bundle with the sorted distinct list of rules it breaks, over all four tables."""
    from rowtide.entities import ENTITIES

    exprs = []
    for e in ENTITIES.values():
        exprs.extend(staging_rules(e, in_bundle=True)[0])
    listed = f"list_sort(list_distinct(list_filter([{', '.join(exprs)}], lambda x: x IS NOT NULL)))"
    return f"SELECT seq, {listed} AS reasons FROM bundles"


def accepted(entity: EntitySpec) -> str:
    """Conformed rows of one table from bundles that break no rule in any table."""
    _, values = staging_rules(entity, in_bundle=True)
    cols = ", ".join(f"{values[c]} AS \"{c}\"" for c in entity.columns)
    return (
        f"SELECT b.seq, {cols} FROM bundles b JOIN ({bundle_reasons()}) r ON r.seq = b.seq "
        f"WHERE len(r.reasons) = 0"
    )


def upserted(entity: EntitySpec, incoming: str) -> str:
    """Version 2 of the staged table after applying ``incoming`` rows in seq order."""
    k = entity.key
    u = entity.update_column
    cols = []
    for c in entity.columns:
        if c == k:
            cols.append(f"coalesce(c.\"{k}\", f.\"{k}\") AS \"{k}\"")
        elif c == u:
            cols.append(f"CASE WHEN l.\"{k}\" IS NOT NULL THEN l._last ELSE c.\"{u}\" END AS \"{u}\"")
        else:
            cols.append(f"CASE WHEN c.\"{k}\" IS NOT NULL THEN c.\"{c}\" ELSE f.\"{c}\" END AS \"{c}\"")
    return f"""
WITH cur AS (SELECT DISTINCT * EXCLUDE (version) FROM staged_{entity.name} WHERE version = 2),
inc AS ({incoming}),
f AS (SELECT * FROM inc WHERE "{k}" IS NOT NULL QUALIFY row_number() OVER (PARTITION BY "{k}" ORDER BY seq) = 1),
l AS (SELECT "{k}", "{u}" AS _last FROM inc WHERE "{k}" IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY "{k}" ORDER BY seq DESC) = 1)
SELECT {", ".join(cols)}
FROM cur c FULL OUTER JOIN f ON c."{k}" = f."{k}" LEFT JOIN l ON l."{k}" = coalesce(c."{k}", f."{k}")
"""
