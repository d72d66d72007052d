"""Forgetting deleted users: what leaves the log, what stays, and what is served afterwards."""

import json
import tempfile

from pyspark.sql import functions as F

from rowtide.entities import ENTITIES, LOGINS, PURCHASES, USERS
from rowtide.operators import erasure
from rowtide.plans.common import entity_messages, messages
from rowtide.plans.erasure import forget_deleted_users
from rowtide.plans.serving import revenue_by_product, serving_rows
from rowtide.sources.versions import read_visible, visible_version
from tests.builders import message, messages_df, purchase, user, wrapped
from tests.compare import spark_rows
from tests.conftest import data_dir

SMALL = data_dir("sf0.01")


def test_forgotten_users_leave_the_log_and_the_tables(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    gone = [r[0] for r in erasure.deleted_users(entity_messages(spark, SMALL, USERS)).collect()]
    actions = {r["action"] for r in forget_deleted_users(spark, SMALL, work=work).collect()}
    assert gone and actions == {"redact", "remove"}
    _, path = visible_version(spark, work)
    theirs = F.col("user_id").isin(gone)
    for e in ENTITIES.values():
        before = serving_rows(spark, SMALL, e)
        if e is PURCHASES:
            expected = before.withColumn("user_id", F.when(~theirs, F.col("user_id")))
        else:
            expected = before.filter(~theirs)
        assert spark_rows(read_visible(spark, work, e.name)) == spark_rows(expected.select(*e.columns))
    assert spark_rows(revenue_by_product(spark, path)) == spark_rows(revenue_by_product(spark, SMALL))
    text = [str(bytes(r["value"] or b"") + bytes(r["key"] or b"")) for r in messages(spark, path).collect()]
    assert not [t for t in text if any(g in t for g in gone)]
    assert forget_deleted_users(spark, SMALL, work=work).collect() == []


def test_only_the_forgotten_id_is_blanked_in_purchases(spark):
    # Users, ids and broken values made up for the test; one id needs escapes in JSON.
    odd = 'a"\\E$1'
    key = json.dumps({"payload": {"user_id": odd}}).encode()
    sold = wrapped(before=purchase(user="stays"), after=purchase(user=odd, product=f'"user_id":"{odd}"'))
    log = [
        message(wrapped(after=user(odd)), 1, topic=USERS.topic()),
        message(wrapped(after=user("back")), 2, topic=USERS.topic()),
        message(wrapped(before=user("back"), op="d"), 3, topic=USERS.topic()),
        message(wrapped(before=user(odd), op="d"), 4, topic=USERS.topic()),
        message(None, 5, topic=USERS.topic(), key=key),
        message(wrapped(after=user("back")), 6, topic=USERS.topic()),
        message("{bad", 7, topic=LOGINS.topic()),
        message("{}", 8, topic=LOGINS.topic()),
        message(json.dumps({"after": {"user_id": odd}}), 9, topic="other"),
        message("{bad", 10, topic="other"),
        message(sold, 11),
        message(sold, 11),
        message(wrapped(after=purchase(user=odd + "x")), 12),
    ]
    rows = messages_df(spark, log)
    gone = erasure.deleted_users(rows.filter(F.col("topic") == USERS.topic()))
    assert [r[0] for r in gone.collect()] == [odd]
    found = erasure.erasures(rows, gone, [e.topic() for e in ENTITIES.values()], PURCHASES.topic())
    assert {r["offset"]: r["action"] for r in found.collect()} == {**dict.fromkeys((1, 4, 5, 7, 9), "remove"), 11: "redact"}
    kept = sorted((r["offset"], bytes(r["value"]).decode()) for r in erasure.erased(rows, found).collect())
    blanked = sold.replace('"user_id": ' + json.dumps(odd), '"user_id": null')
    assert blanked != sold
    texts = {r[4]: r[1].decode() for r in log if r[1] is not None}
    assert kept == [(o, texts[o]) for o in (2, 3, 6, 8, 10)] + [(11, blanked)] * 2 + [(12, texts[12])]
