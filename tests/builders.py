"""Small hand-built inputs for the unit tests.

All names, keys and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from rowtide.sources.messages import MESSAGE_SCHEMA

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def wrapped(after=None, before=None, op="c", ts_ms=1, extra=None) -> str:
    payload = {"before": before, "after": after, "source": {"table": "t"}, "op": op, "ts_ms": ts_ms, "transaction": None}
    if extra:
        payload.update(extra)
    return json.dumps({"schema": {"type": "struct"}, "payload": payload})


def message(value, offset, partition=0, topic="src01.profile_store.purchases", key=None):
    raw = None if value is None else value.encode("utf-8")
    return (key, raw, topic, partition, offset, T0 + dt.timedelta(seconds=offset), 0)


def messages_df(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def purchase(pid="p-1", user="u-1", product="Laptop", unit="AYag", qty=2, total="Aw1A", ts=1758794400000):
    return {
        "purchase_id": pid,
        "user_id": user,
        "product": product,
        "unit_price": unit,
        "quantity": qty,
        "total": total,
        "timestamp": ts,
    }


def user(uid="k", first="Ann", email="a@x"):
    return {
        "user_id": uid,
        "gender": "female",
        "title": "Ms",
        "first_name": first,
        "last_name": "Example",
        "email": email,
        "dob_date": "1990-04-01T08:00:00.000Z",
        "dob_age": 35,
        "registered_date": "2015-06-01T12:00:00.000Z",
        "registered_age": 10,
        "phone": "555-0100",
        "cell": "555-0101",
        "nat": "NZ",
    }
