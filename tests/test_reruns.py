"""What a second run, a late file or an empty input does. All rows are made up for these tests."""

import pytest

from podium.functions.times import parse_schedule_time
from podium.operators.outbox import read_outbox, with_message_ids, write_outbox
from podium.plans import ratings
from podium.sources import jdbc
from tests.conftest import table

LINE = "{user},Ann,Lee,a@x,{session},1,A,1"


@pytest.fixture()
def users(spark):
    return table(spark, "users", [(i, "participant", "Ann", "Lee", "a@x") for i in (1, 2, 3)])


def lines(spark, rows):
    return table(spark, "registration_lines", [(i, name, LINE.format(user=u, session=s)) for i, name, u, s in rows])


def test_outbox_keeps_run_keys_as_text(spark, scratch):
    rows = spark.createDataFrame([(1, "a@x", "s", "b")], "user_id long, email string, subject string, body string")
    path = f"{scratch}/outbox"
    assert write_outbox(with_message_ids(rows.limit(0), "news", "none"), path) == 0
    assert read_outbox(spark, path).count() == 0
    for key in ("07", "7", "2025-06-09", "retry-a"):
        assert write_outbox(with_message_ids(rows, "news", key), path) == 1
        assert write_outbox(with_message_ids(rows, "news", key), path) == 0
    assert sorted(r.run_key for r in read_outbox(spark, path).collect()) == ["07", "2025-06-09", "7", "retry-a"]


def test_later_jobs_see_refreshed_rates(spark, data_root, scratch):
    folder, target = f"{data_root}/sf0.001", scratch + "/refreshed"
    refreshed = {r.id: r.session_rate for r in ratings.refresh_session_ratings(spark, folder, target_root=target).collect()}
    top = ratings.top_sessions(spark, folder, target_root=target).collect()
    best = sorted((r for r in refreshed.values() if r is not None), reverse=True)[:len(top)]
    assert [r.session_rate for r in top] == best


def test_second_60_is_no_time(spark):
    rows = spark.createDataFrame([("2025-01-01 09:00:60",), ("2025-01-01 09:00:59",)], "t string")
    assert [r[0] is None for r in rows.select(parse_schedule_time("t")).collect()] == [True, False]


def test_update_statement_quotes_names_for_mysql():
    statement = jdbc.keyed_update_statement("sessions", "new", "id", "session_rate", jdbc.name_quote("jdbc:mysql://host/db"))
    assert "`session_rate`" in statement and '"' not in statement
