import pandas as pd

from podium.operators.outbox import deliver, read_outbox, with_message_ids, write_outbox
from podium.sources.snapshots import complete_versions, read_latest, write_version
from podium.sources.sql_files import register_tables, run_sql_file

# Addresses below are made up for the test.


def messages(spark):
    rows = [(1, "a@example.org", "s", "hello"), (1, "a@example.org", "s", "hello"), (2, None, "s", "hi")]
    return with_message_ids(spark.createDataFrame(rows, "user_id long, email string, subject string, body string"),
                            "note", "run-1")


def test_outbox_stores_each_message_once(spark, scratch):
    path = f"{scratch}/outbox"
    assert write_outbox(messages(spark), path) == 2
    assert write_outbox(messages(spark), path) == 0
    stored = read_outbox(spark, path)
    assert stored.count() == 2 and stored.select("message_id").distinct().count() == 2


def test_delivery_reports_a_status_per_message(spark):
    def transport(batch: pd.DataFrame) -> pd.DataFrame:
        ok = batch["email"].notna()
        return pd.DataFrame({"message_id": batch["message_id"], "delivered": ok,
                             "detail": ["sent" if v else "no address" for v in ok]})
    status = {r["delivered"] for r in deliver(messages(spark).dropDuplicates(["message_id"]), transport).collect()}
    assert status == {True, False}


def test_versions_are_complete_and_increasing(spark, scratch):
    root = f"{scratch}/t"
    write_version(spark.range(3), root)
    write_version(spark.range(5), root)
    assert complete_versions(spark, root) == [1, 2]
    assert read_latest(spark, root).count() == 5


def test_sql_file_with_bound_parameters(spark, data_root, scratch):
    path = f"{scratch}/speaker_votes.sql"
    with open(path, "w") as f:
        f.write("SELECT speaker_id, avg(rating) AS r FROM speaker_ratings WHERE speaker_id = :sid GROUP BY speaker_id")
    register_tables(spark, f"{data_root}/sf0.001", ["speaker_ratings"])
    rows = run_sql_file(spark, path, {"sid": 1}).collect()
    assert len(rows) == 1 and rows[0]["speaker_id"] == 1


def test_append_by_schema_conforms_columns(spark, scratch):
    from podium.schemas import TABLES
    from podium.sources.snapshots import append_by_schema
    path = f"{scratch}/participant_session"
    append_by_schema(spark.createDataFrame([(1, 21)], "user_id int, session_id int"), TABLES["participant_session"], path)
    rows = spark.read.parquet(path).collect()
    assert [tuple(r) for r in rows] == [(1, 21, None)]
    assert spark.read.parquet(path).schema == TABLES["participant_session"]


def test_messages_are_dealt_out_before_they_are_sorted(spark, scratch):
    from podium.operators.outbox import new_messages, with_message_ids
    rows = spark.createDataFrame([(1, "a@x.org", "s", "b")] * 3, "user_id long, email string, subject string, body string")  # made up
    new = new_messages(with_message_ids(rows, "reminder", "1"), f"{scratch}/outbox")
    assert new.count() == 1
    below = new._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning(message_id")
    assert len(below) == 2 and "Aggregate" not in below[1] and "Sort" not in below[1]
