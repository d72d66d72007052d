import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from rowtide.entities import LOCATIONS, PURCHASES, USERS
from rowtide.operators import ingest

# A made-up profile in the shape the profile API returns.
PROFILE = {
    "gender": "female",
    "name": {"title": "Dr", "first": "Zoë", "last": "Example"},
    "email": "u1@example.com",
    "phone": "555-0100",
    "cell": "555-0101",
    "nat": "NZ",
    "dob": {"date": "1990-04-01T08:00:00.000Z", "age": 35},
    "registered": {"date": "2015-06-01T12:00:00.000Z", "age": 10},
    "login": {"uuid": "u-1", "username": "user1", "password": "pw1", "salt": "s1", "md5": "m1", "sha1": "a1", "sha256": "b1"},
    "location": {
        "street": {"number": 42, "name": "Test Road"},
        "city": "Alpha",
        "state": "North",
        "country": "New Zealand",
        "postcode": 9016,
        "coordinates": {"latitude": "-45.8700", "longitude": "170.5000"},
        "timezone": {"offset": "+12:00", "description": "Test zone"},
    },
}


def _reply(*profiles):
    return json.dumps({"results": list(profiles), "info": {"seed": "x"}})


def _with(**changes):
    p = json.loads(json.dumps(PROFILE))
    for path, value in changes.items():
        node = p
        parts = path.split("__")
        for part in parts[:-1]:
            node = node[part]
        node[parts[-1]] = value
    return p


def test_failed_replies_become_rejects_and_the_rest_profiles(spark):
    rows = [
        (1, 500, _reply(PROFILE)),
        (2, 200, json.dumps({"results": []})),
        (3, 200, json.dumps({"info": {}})),
        (4, 200, '{"results": [{"login"'),
        (5, 200, None),
        (6, 200, _reply(PROFILE, _with(login__uuid="u-2"))),
        (7, 200, _reply(_with(location__postcode="0123"))),
        (8, 200, _reply(_with(location__postcode="AB1 2CD"))),
        (9, 200, _reply(_with(location__postcode=None))),
        (10, 200, json.dumps({"results": [PROFILE, 5]})),
    ]
    scanned = ingest.scan_replies(spark.createDataFrame(rows, "seq long, status int, body string"))
    rejects = {r["seq"]: r["reason"] for r in ingest.reply_rejects(scanned).collect()}
    assert rejects == {1: "http_status", 2: "no_results", 3: "no_results", 4: "malformed", 5: "malformed"}
    profiles = {r["seq"]: r for r in ingest.flat_profiles(scanned).collect()}
    assert profiles[6]["user_id"] == profiles[10]["user_id"] == "u-1"
    assert [profiles[s]["postcode"] for s in (6, 7, 8, 9)] == ["9016", "0123", "AB1 2CD", None]
    assert profiles[6]["street_number"] == "42" and profiles[6]["first_name"] == "Zoë"


def _bundles(spark, rows):
    bundle_schema = (
        "seq long, user struct<gender string, name struct<title string, first string, last string>, "
        "location struct<street struct<number string, name string>, city string, state string, country string, "
        "postcode string, coordinates struct<latitude string, longitude string>, timezone struct<offset string, "
        "description string>>, email string, login struct<uuid string, username string, password string, "
        "salt string, md5 string, sha1 string, sha256 string>, dob struct<date string, age int>, "
        "registered struct<date string, age int>, phone string, cell string, nat string>, "
        "purchase struct<purchase_id string, user_id string, product string, unit_price string, quantity int, "
        "total string, timestamp string>"
    )
    data = [(seq, json.dumps(u), json.dumps(p) if p is not None else None) for seq, u, p in rows]
    raw = spark.createDataFrame(data, "seq long, u string, p string")
    schema = spark.createDataFrame([], bundle_schema).schema
    return raw.select(
        "seq",
        F.from_json("u", schema["user"].dataType).alias("user"),
        F.from_json("p", schema["purchase"].dataType).alias("purchase"),
    )


def _landed_user(**changes):
    u = _with(**changes)
    u["location"]["street"]["number"] = str(u["location"]["street"]["number"])
    u["location"]["postcode"] = None if u["location"]["postcode"] is None else str(u["location"]["postcode"])
    return u


def _purchase(pid="p-1", total="2000.00", ts="2026-03-05T10:00:00"):
    return {"purchase_id": pid, "user_id": "u-1", "product": "Laptop", "unit_price": "1000.00", "quantity": 2, "total": total, "timestamp": ts}


def test_bundle_checks_name_every_broken_rule(spark):
    rows = [
        (1, _landed_user(login__uuid=None), _purchase()),
        (2, _landed_user(nat="ABCDEFGHIJK"), _purchase()),
        (3, _landed_user(location__street__number="12B"), _purchase()),
        (4, _landed_user(), _purchase(total="100000000")),
        (5, _landed_user(), None),
        (6, _landed_user(), _purchase(total="1.005", ts="2026-03-05T23:59:59.5")),
        (7, _landed_user(), _purchase(ts="not a time")),
    ]
    checked = ingest.bundle_checks(_bundles(spark, rows))
    reasons = {r["seq"]: r["reasons"] for r in ingest.bundle_rejects(checked).collect()}
    assert reasons == {
        1: ["locations.user_id:null_key", "logins.user_id:null_key", "users.user_id:null_key"],
        2: ["users.nat:too_long"],
        3: ["locations.street_number:not_integer"],
        4: ["purchases.total:out_of_range"],
        5: ["purchases.purchase_id:null_key"],
        7: ["purchases.timestamp:bad_time"],
    }
    accepted = ingest.accepted_rows(checked, PURCHASES).collect()
    assert [(r["seq"], r["total"], r["timestamp"]) for r in accepted] == [
        (6, Decimal("1.01"), dt.datetime(2026, 3, 6, 0, 0, 0))
    ]
    loc = ingest.accepted_rows(checked, LOCATIONS).first()
    assert loc["street_number"] == 42
    assert [r["seq"] for r in ingest.accepted_rows(checked, USERS).collect()] == [6]


def test_pricing_matches_names_exactly(spark):
    catalog = spark.createDataFrame(
        [("Laptop", Decimal("1000.00")), ("Legacy Dock", None)], "product string, price decimal(10,2)"
    )
    requests = spark.createDataFrame(
        [
            ("p1", "u", "Laptop", 2, "2026-03-05T10:00:00.123456"),
            ("p2", "u", "laptop", 2, "2026-03-05T10:00:00"),
            ("p3", "u", "Laptop ", 2, "2026-03-05T10:00:00"),
            ("p4", "u", "Legacy Dock", 1, "2026-03-05T10:00:00"),
            ("p5", "u", "Laptop", None, "bad"),
        ],
        "purchase_id string, user_id string, product string, quantity int, requested_at string",
    )
    got = {r["purchase_id"]: r for r in ingest.price_requests(requests, catalog).collect()}
    assert got["p1"]["total"] == Decimal("2000.00")
    assert got["p1"]["timestamp"] == dt.datetime(2026, 3, 5, 10, 0, 0, 123456)
    assert all(got[p]["unit_price"] is None and got[p]["total"] is None for p in ("p2", "p3", "p4"))
    assert got["p5"]["unit_price"] == Decimal("1000.00") and got["p5"]["total"] is None
    assert got["p5"]["timestamp"] is None


def test_bundles_are_written_nested_with_rejects_beside_them(spark):
    import tempfile

    from rowtide.plans import ingest as ingest_jobs
    from tests.conftest import data_dir

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    flat = ingest_jobs.bundles_from_responses(spark, data_dir("sf0.01"), work=work)
    written = spark.read.parquet(f"{work}/bundles")
    assert written.schema["user"].dataType.fieldNames()[:2] == ["gender", "name"]
    assert "purchase_id" in written.schema["purchase"].dataType.fieldNames()
    assert written.count() == flat.count()
    rejects = spark.read.parquet(f"{work}/reply_rejects")
    assert rejects.count() == ingest_jobs.profile_scan_rejects(spark, data_dir("sf0.01")).count() > 0
    assert set(r["reason"] for r in rejects.collect()) <= {"http_status", "malformed", "no_results"}
