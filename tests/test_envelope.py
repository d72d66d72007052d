import datetime as dt
import json

from pyspark.sql import types as T

from rowtide.entities import LOCATIONS, PURCHASES, USERS
from rowtide.operators import envelope
from rowtide.plans import feeds
from tests.builders import message, messages_df, purchase, user, wrapped


def test_wrapped_purchase_decodes_to_typed_values(spark):
    df = messages_df(spark, [message(wrapped(after=purchase()), 0)])
    row = envelope.after_images(df, PURCHASES).first()
    assert tuple(row) == (0, 0, "p-1", "u-1", "Laptop", 1000.0, 2, 2000.0, dt.datetime(2025, 9, 25, 10, 0))


def test_only_after_images_with_a_key_count(spark):
    missing_last = purchase(pid="p-8")
    del missing_last["timestamp"]
    rows = [
        message(wrapped(after=purchase(pid="p-1"), op="c"), 0),
        message(wrapped(after=purchase(pid="p-2"), op="r"), 1),
        message(wrapped(after=purchase(pid="p-3"), op="u"), 2),
        message(wrapped(after=None, before=purchase(pid="p-1"), op="d"), 3),
        message(None, 4),
        message("{bad", 5),
        message("{}", 6),
        message("", 7),
        message(json.dumps({"before": None, "after": purchase(pid="p-4"), "op": "c"}), 8),
        message(wrapped(after=purchase(pid=None)), 9),
        message(wrapped(after=dict(purchase(pid="p-5"), colour="red")), 10),
        message(wrapped(after=missing_last), 11),
        message(wrapped(after=purchase(pid="p-6", user=None)), 12),
        message(wrapped(after=purchase(pid="")), 13),
    ]
    got = {r["purchase_id"]: r for r in envelope.after_images(messages_df(spark, rows), PURCHASES).collect()}
    assert sorted(got) == ["", "p-1", "p-2", "p-3", "p-5", "p-6", "p-8"]
    assert got["p-8"]["timestamp"] is None
    assert got["p-6"]["user_id"] is None


def test_a_field_of_the_wrong_type_is_null_and_keeps_the_row(spark):
    bad = dict(purchase(pid="p-1"), quantity="two")
    row = envelope.after_images(messages_df(spark, [message(wrapped(after=bad), 0)]), PURCHASES).first()
    assert row["purchase_id"] == "p-1" and row["quantity"] is None and row["total"] == 2000.0


def test_street_number_comes_out_as_text(spark):
    after = {"user_id": "u-1", "street_number": 42, "city": "Alpha", "postcode": "0123"}
    df = messages_df(spark, [message(wrapped(after=after), 0, topic="src01.profile_store.locations")])
    row = envelope.after_images(df, LOCATIONS).first()
    assert row["street_number"] == "42" and row["postcode"] == "0123"


def test_bare_decoder_fills_only_unwrapped_payloads(spark):
    rows = [
        message(wrapped(after=user()), 0),
        message(json.dumps({"before": None, "after": user(uid="b"), "op": "c"}), 1),
        message(json.dumps({"before": user(), "after": None, "op": "d"}), 2),
        message(None, 3),
        message("{bad", 4),
    ]
    got = {r["offset"]: r for r in envelope.decode_bare(messages_df(spark, rows), USERS).collect()}
    assert len(got) == 5
    assert got[1]["user_id"] == "b" and got[1]["dob_age"] == 35
    for off in (0, 2, 3, 4):
        assert all(got[off][c] is None for c in USERS.columns)


def test_quarantine_gives_the_first_reason(spark):
    rows = [
        message(wrapped(after=purchase()), 0),
        message(None, 1),
        message("{bad", 2),
        message("", 3),
        message("{}", 4),
        message(json.dumps({"after": purchase(), "op": "c"}), 5),
        message(wrapped(after=None, before=purchase(), op="d"), 6),
        message(wrapped(after=purchase(pid=None)), 7),
        message(None, 1),
    ]
    got = {r["offset"]: r["reason"] for r in envelope.quarantine(messages_df(spark, rows), {"src01.profile_store.purchases": PURCHASES.key}).collect()}
    assert got == {
        1: "tombstone",
        2: "unparseable",
        3: "unparseable",
        4: "no_payload",
        5: "no_payload",
        6: "delete",
        7: "null_key",
    }


def test_plain_money_and_iso_times_are_options(spark):
    from pyspark.sql import functions as F

    from rowtide.operators.envelope import typed_values

    rows = spark.createDataFrame(
        [("p", "u", "x", "12.345", 1, "1000", "2025-09-25T10:00:00")],
        "purchase_id string, user_id string, product string, unit_price string, quantity int, total string, timestamp string",
    )
    got = typed_values(rows.withColumn("extra", F.lit(7)), PURCHASES, money="plain", time="iso").first()
    assert (got["unit_price"], got["total"], got["timestamp"], got["extra"]) == (
        12.35,
        1000.0,
        dt.datetime(2025, 9, 25, 10, 0),
        7,
    )


def test_feeds_with_plain_money_and_iso_times_decode(spark):
    after = purchase(unit="1000.00", total="2000", ts="2025-09-25T10:00:00")
    row = envelope.after_images(
        messages_df(spark, [message(wrapped(after=after), 0)]), PURCHASES, money="plain", time="iso"
    ).first()
    assert (row["unit_price"], row["total"], row["timestamp"]) == (1000.0, 2000.0, dt.datetime(2025, 9, 25, 10, 0))


def test_copies_that_differ_only_in_what_is_null_do_not_agree(spark, tmp_path):
    rows = [
        message("a", 1, key=None),
        message(None, 1, key=b"a"),
        message("b", 2, key=b"k"),
        message("b", 2, key=b"k"),
        message("c", 3),
    ]
    messages_df(spark, rows).write.parquet(str(tmp_path / "change_messages.parquet"))
    got = {r["offset"]: (r["copies"], r["same_content"]) for r in feeds.replayed_messages(spark, str(tmp_path)).collect()}
    assert got == {1: (2, False), 2: (2, True)}


def test_quarantined_messages_are_written_beside_the_serving_tables(spark, tmp_path):
    messages_df(spark, [message("{bad", 5), message(None, 6)]).write.parquet(str(tmp_path / "change_messages.parquet"))
    returned = feeds.decode_quarantine(spark, str(tmp_path), work=str(tmp_path / "work"))
    written = spark.read.parquet(str(tmp_path / "work/quarantine"))
    assert {(r["offset"], r["reason"]) for r in written.collect()} == {(5, "unparseable"), (6, "tombstone")}
    assert returned.count() == 2


def test_money_sent_as_a_number_is_not_wire_money(spark):
    rows = [message(wrapped(after=purchase(unit=1000, total="AYag")), 0)]
    row = envelope.after_images(messages_df(spark, rows), PURCHASES).first()
    assert (row["unit_price"], row["total"]) == (None, 1000.0)
    sent = envelope.purchase_wire_values(messages_df(spark, rows)).first()
    assert (sent["unit_price_wire"], sent["unit_price"]) == ("1000", None)


def test_bare_decoder_takes_any_row_schema(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType())])
    rows = [message(json.dumps({"after": {"id": 7, "note": "n"}, "op": "c"}), 0), message("{bad", 1)]
    got = envelope.decode_bare(messages_df(spark, rows), schema).orderBy("offset").collect()
    assert [tuple(r) for r in got] == [(0, 0, 7, "n"), (0, 1, None, None)]


def test_text_after_the_json_and_objects_as_keys(spark):
    # Values that no connector should send, made up for the test.
    odd = {**user("k2"), "email": {"at":"x"}, "first_name": "[Ann]", "last_name": '{"a":1}', "nat": 5}
    values = [
        wrapped(after=user("k1")) + " x",
        wrapped(after=odd),
        wrapped(after={**user(), "user_id": {"a": 1}}),
        wrapped(after=user("k3")).replace('"', "'"),
    ]
    log = messages_df(spark, [message(v, i, topic=USERS.topic()) for i, v in enumerate(values)])
    rows = envelope.after_images(log, USERS).collect()
    assert [(r.user_id, r.email, r.first_name, r.last_name, r.nat) for r in rows] == [("k2", '{"at":"x"}', "[Ann]", '{"a":1}', "5")]
    aside = envelope.quarantine(log, {USERS.topic(): "user_id"}).collect()
    assert sorted((r.offset, r.reason) for r in aside) == [(0, "unparseable"), (2, "null_key"), (3, "unparseable")]
