import random

import pandas as pd
import pyarrow as pa

from podium.operators import attendance as A
from podium.operators.outbox import deliver_pending, delivery_state
from podium.plans.attendance import erase_users, personal_agendas
from tests.conftest import table

# Users, addresses, registrations and schedules below are made up for the tests.


def rows(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns or df.columns).collect())


def test_waiting_list_places_follow_arrival_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(A, "PLACE_BLOCK", 2)
    accepted = spark.createDataFrame([(5, 1, 10), (1, 1, 11), (2, 1, 12), (7, 1, 11), (9, 1, 13), (3, 2, 10), (4, 9, 10)],
                                     "line_id long, event_id long, user_id long")
    events = table(spark, "conf_events", [(1, None, None, None, None, None, 2), (2, None, None, None, None, None, None)])
    assert rows(A.event_waiting_list(accepted, events), "event_id", "place", "user_id", "line_id", "status") == [
        (1, 1, 11, 1, "admitted"), (1, 2, 12, 2, "admitted"), (1, 3, 10, 5, "waiting"), (1, 4, 13, 9, "waiting"),
        (2, 1, 10, 3, "admitted")]


def test_agendas_equal_the_greedy_rule(spark):
    draw = random.Random(3)
    stamp = lambda hour: f"2025-03-01 {hour:02d}:00:00"
    times = {i: (a := draw.randrange(20), a + draw.randrange(4)) for i in range(40)}  # some end as they start
    votes = [(u, draw.randrange(45), None) for u in range(6) for _ in range(15)]
    sessions = table(spark, "sessions", [(i, f"s{i}", 1, stamp(a), stamp(b), None) for i, (a, b) in times.items()]
                     + [(44, "no time", 1, "TBD", None, None)])
    users = table(spark, "users", [(u, None, None, None, None) for u in range(5)])
    want = []
    for user in range(5):
        free, position = -1, 0
        chosen = {s for u, s, _ in votes if u == user and s in times and times[s][1] > times[s][0]}
        for session in sorted(chosen, key=lambda s: (times[s][1], s)):
            if times[session][0] >= free:
                free, position = times[session][1], position + 1
                want.append((user, position, session, stamp(times[session][0])))
    got = A.personal_agendas(table(spark, "participant_session", votes), sessions, users)
    assert rows(got, "user_id", "position", "session_id", got.start_ts.cast("string")) == want


def test_related_sessions_by_shared_audience(spark):
    votes = table(spark, "participant_session", [(1, 10, 5), (1, 10, 3), (1, 11, None), (2, 10, 1), (2, 11, 1), (2, 12, 1),
                                                 (3, 13, 4), (None, 13, 4), (None, 10, 4)])
    assert rows(A.related_sessions(votes, 1)) == [(10, 1, 11, 2, 1.0), (11, 1, 10, 2, 1.0), (12, 1, 10, 1, 0.5)]


def test_related_sessions_of_busy_users(spark):
    attends = {1: range(60), 2: range(0, 60, 2), 3: range(0, 60, 3), 4: [7, 8]}
    votes = table(spark, "participant_session", [(user, s, 5) for user, sessions in attends.items() for s in sessions])
    audience = {s: {u for u, sessions in attends.items() if s in sessions} for s in range(60)}
    expected = []
    for s, people in audience.items():
        others = sorted((-len(people & audience[o]) / len(people | audience[o]), o) for o in audience if o != s)
        expected += [(s, i + 1, o, len(people & audience[o]), -alike) for i, (alike, o) in enumerate(others[:3])]
    assert rows(A.related_sessions(votes, 3, block_sessions=7)) == expected


def test_counted_pairs_of_sessions_meet_no_other_table(spark):
    plan = A.related_sessions(table(spark, "participant_session", [(1, 10, 5), (1, 11, 5)]))._jdf.queryExecution().optimizedPlan().toString()
    after_counting = plan[:plan.index("Aggregate")]
    assert "Join" not in after_counting and "Window" not in after_counting


def test_most_similar_sessions_whatever_order_they_come_in(monkeypatch):
    monkeypatch.setattr(A, "PAIRS_AT_A_TIME", 20)
    pairs = [(s, o, 1 + (s + o) % 3, ((s * o) % 5) / 5) for s in range(4) for o in range(40) if s != o]
    mixed = sorted(pairs, key=lambda r: r[1] * 7 % 41)
    columns = ["session_id", "related_session_id", "n_common", "similarity"]
    batches = [pa.RecordBatch.from_pylist([dict(zip(columns, r)) for r in mixed[at:at + 9]]) for at in range(0, len(mixed), 9)]
    got = [tuple(r[c] for c in ("session_id", "rank", *columns[1:])) for b in A._most_similar(batches, 3) for r in b.to_pylist()]
    best = [sorted((r for r in pairs if r[0] == s), key=lambda r: (-r[3], r[1]))[:3] for s in range(4)]
    assert got == [(s, i + 1, *rest) for found in best for i, (s, *rest) in enumerate(found)]


def test_erased_users_are_gone_and_stay_gone(spark, scratch):
    base = f"{scratch}/tables"
    given = {
        "users": [(1, "Guest", "A", "B", "a@x"), (2, None, "C", "D", None), (3, "guest", None, None, None)],
        "user_info": [(1,), (1,), (None,)], "participant": [(2,), (3,)], "participant_session": [(1, 7, 5), (2, 7, 5)],
        "participant_event": [(7, 3), (7, 3)],
        "registration_lines": [(1, "f", "id,name"), (2, "f", "\ufeff1,A"), (3, "f", "+3"), (4, "f", "13,x"), (5, "f", None)]}
    for name, values in given.items():
        table(spark, name, values).write.parquet(f"{base}/{name}.parquet")
    assert rows(erase_users(spark, base, target_root=f"{scratch}/new")) == [
        ("participant", 2, 1), ("participant_event", 2, 2), ("participant_session", 2, 1),
        ("registration_lines", 5, 2), ("user_info", 3, 2), ("users", 3, 2)]
    again = erase_users(spark, base, ids=[1, 3], target_root=f"{scratch}/new")
    assert {r.n_removed for r in again.collect()} == {0}


def test_pending_messages_are_offered_until_final(spark, scratch):
    messages = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3), ("d", 4)], "message_id string, user_id long")

    def answer(offered: pd.DataFrame) -> pd.DataFrame:
        detail = offered["message_id"].map({"a": "sent", "b": "refused", "c": "busy", "d": "busy"})
        detail = detail.mask((offered["message_id"] == "d") & (offered["n_offers"] == 1), "sent")
        return offered[["message_id"]].assign(delivered=detail == "sent", detail=detail)

    log = f"{scratch}/log"
    for _ in range(4):
        deliver_pending(messages, log, answer)
    assert rows(delivery_state(messages, log), "message_id", "status", "n_offers") == [
        ("a", "sent", 1), ("b", "refused", 1), ("c", "given_up", 3), ("d", "sent", 2)]


def test_agendas_are_sent_once(spark, scratch):
    base = f"{scratch}/tables"
    table(spark, "users", [(1, None, "A", "B", "a@x")]).write.parquet(f"{base}/users.parquet")
    table(spark, "sessions", [(7, "Talk", 1, "2025-03-01 09:00:00", "2025-03-01 10:00:00", None)]).write.parquet(f"{base}/sessions.parquet")
    table(spark, "participant_session", [(1, 7, 5)]).write.parquet(f"{base}/participant_session.parquet")
    for _ in range(2):
        personal_agendas(spark, base, "march", f"{scratch}/outbox")
    assert [r.body for r in spark.read.parquet(f"{scratch}/outbox").collect()] == ["2025-03-01 09:00  Talk"]
