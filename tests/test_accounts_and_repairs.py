"""Merged accounts, user records, repaired lines and times. All people, addresses and faulty lines are made up."""

import datetime as dt
import json
import os
import random

from podium.operators import shares
from podium.operators.recovery import quoted_fields
from podium.operators.session_times import session_times, with_repaired_times
from podium.plans import accounts
from podium.sources.snapshots import read_latest
from podium.sources.tables import Tables
from tests.conftest import table

HEADER = "id,name,surname,email,session_id,chairNumber,zone,eventId"


def write_tables(spark, folder, **rows):
    for name in ("users", "user_info", "participant", "participant_session", "participant_event", "sessions", "registration_lines"):
        table(spark, name, rows.get(name, [])).write.parquet(f"{folder}/{name}.parquet")


def test_accounts_of_one_address_become_one(spark, scratch):
    base, root = f"{scratch}/tables", f"{scratch}/root"
    write_tables(spark, base, users=[(5, "x", " ", "E", "A@x.org "), (9, "y", "Ann", None, "a@x.org"), (7, "z", None, "F", "a@X.org"),
                                     (1, "x", "Bo", "B", " "), (2, "x", "Bo", "B", None), (3, "x", "Cy", "C", "c@x.org")],
                 user_info=[(9,), (9,), (1,)], participant=[(7,), (3,)], participant_session=[(9, 1, 5), (7, 1, None), (5, 2, 3), (3, 1, 1)],
                 participant_event=[(4, 7), (4, 9)])
    assert list(map(tuple, accounts.merge_user_accounts(spark, base, root).collect())) == [(5, [7, 9], "Ann", "E", "A@x.org ", 2, 2)]
    t = Tables(spark, base, root)
    assert sorted(r.id for r in t.users.collect()) == [1, 2, 3, 5]
    assert sorted(r.user_id for r in t.user_info.collect()) == [1, 5, 5]
    assert sorted(map(tuple, t.participant_event.collect())) == [(4, 5), (4, 5)]
    assert sorted(map(tuple, read_latest(spark, f"{root}/merged_accounts").collect())) == [(7, 5), (9, 5)]
    assert accounts.merge_user_accounts(spark, base, root).count() == 0


def test_user_records(spark, scratch):
    write_tables(spark, scratch, users=[(1, "x", None, "A", None), (2, None, "Bo", "B", "b@x.org"), (3, None, None, None, None)],
                 user_info=[(1,), (1,)], participant_session=[(1, 8, 4), (1, 8, None), (1, 7, 5), (1, 7, 5)], sessions=[(7, "S", 1, None, None, None)],
                 participant_event=[(6, 1), (5, 1)], registration_lines=[(4, "f", "1,b"), (3, "f", "\ufeff+1,a"), (1, "f", " 1,c"), (2, "f", "2")])
    found = {r.user_id: r for r in accounts.export_user_data(spark, scratch, [1, 2, 77], f"{scratch}/out").collect()}
    assert tuple(found[1]) == (1, "x", None, "A", None, True, False, [(7, "S", 5), (7, "S", 5), (8, None, None), (8, None, 4)], [5, 6],
                               ["\ufeff+1,a", "1,b"])
    assert tuple(found[2])[5:] == (False, False, [], [], ["2"]) and set(found) == {1, 2}
    written = [json.loads(r.value) for r in spark.read.text(f"{scratch}/out").collect()]
    assert {r["user_id"]: r["first_name"] for r in written} == {1: None, 2: "Bo"}


def test_more_rows_are_grouped_in_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(shares, "ROWS_PER_TASK", 10)
    write_tables(spark, scratch, users=[(i, None, None, None, None) for i in range(100)], user_info=[], sessions=[],
                 participant_session=[(i, 7, 5) for i in range(100)], participant_event=[], registration_lines=[])
    records = accounts.export_user_data(spark, scratch)
    assert records.count() == 100 and records.rdd.getNumPartitions() > 20


def test_quoted_fields(spark):
    cases = {'a,"b,c", d ,,e,, \r': ["a", "b,c", "d", "", "e"], '"a ""b"" ",""': ['a "b"', ""], '\ufeff"1",2': ["1", "2"], "": [""],
             'a,"b': None, '"a"b,c': None, 'a"b,c"': ['a"b', 'c"'], ' "a,b"': ['"a', 'b"'], ",x": ["", "x"], '"' + "a" * 100_000: None,
             '"' + '""' * 50_000 + '",z': ['"' * 50_000, "z"]}
    rows = spark.createDataFrame([(line,) for line in cases], "line string").select("line", quoted_fields("line").alias("f"))
    assert {r.line: r.f for r in rows.collect()} == cases


def test_times_are_told_from_activity(spark):
    rng, day = random.Random(3), dt.datetime(2025, 5, 1, tzinfo=dt.timezone.utc)
    sessions, truth, activity = [], {}, []
    for i in range(120):
        start, length = 60 * 24 * i + 5 * rng.randint(0, 150), rng.choice([30, 60, 120])
        truth[i] = [(day + dt.timedelta(minutes=m)).replace(tzinfo=None) for m in (start, start + length)]
        sessions.append((i, "", 1, *[f"{t:%Y-%m-%dT%H:%M}" if i % 4 == 0 else "soon" for t in truth[i]], None))
        for _ in range(rng.choice([50, 50, 80, 400])):
            minute = rng.uniform(start - 12, start + length + 7) if rng.random() > 0.01 else start + rng.uniform(-1500, 1500)
            activity.append((len(activity), day + dt.timedelta(minutes=minute), i))
    sessions += [(200, "", 1, None, "2025-02-30 10:00:00", None), (201, "", 1, "2025-02-03 10:00:01", None, None)]
    activity += [(len(activity), day, 200)] * 60  # copies of one row
    stored, rows = table(spark, "sessions", sessions), table(spark, "session_activity", activity)
    found = session_times(stored, rows, withheld=stored["id"] == 4)
    times = {r.id: r for r in found.collect()}
    assert tuple(times[200])[1:] == (None,) * 4 and tuple(times[201])[1:] == (dt.datetime(2025, 2, 3, 10, 0, 1), "text", None, None)
    errors = []
    for i, (start, end) in truth.items():
        known = i % 4 == 0 and i != 4
        assert {times[i].start_source, times[i].end_source} == {"text" if known else "activity"}
        errors += [] if known else [abs(times[i].start_ts - start), abs(times[i].end_ts - end)]
    assert sum(e <= dt.timedelta(minutes=10) for e in errors) > 0.93 * len(errors)
    repaired = {r.id: r for r in with_repaired_times(stored, found).collect()}
    assert repaired[4].start_time == sessions[4][3] and repaired[200].end_time == "2025-02-30 10:00:00"
    assert repaired[1].start_time == f"{times[1].start_ts:%Y-%m-%d %H:%M:%S}" and len(repaired) == len(sessions)
