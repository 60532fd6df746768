import datetime as dt

from podium.operators import reports as P
from tests.conftest import table

# Users, addresses and schedules below are made up for the test.


def test_orphan_report_counts_nulls_orphans_and_empty_tables(spark):
    from podium.operators.reports import REFERENCE_CHECKS, orphan_reference_report
    names = {c for check in REFERENCE_CHECKS for c in (check[0], check[2])}
    tables = {n: table(spark, n, []) for n in names}
    tables["users"] = table(spark, "users", [(1, None, None, None, None), (2, None, None, None, None)])
    tables["participant"] = table(spark, "participant", [(1,), (1,), (3,), (None,)])
    got = {r["column_name"]: (r["n_rows"], r["n_null"], r["n_orphan"])
           for r in orphan_reference_report(tables).collect()}
    assert len(got) == len(REFERENCE_CHECKS)
    assert got["participant.id"] == (4, 1, 1) and got["user_info.user_id"] == (0, 0, 0)


def test_best_session_ties_to_lower_id(spark):
    events = table(spark, "conf_events", [(1, "E", None, dt.date(2025, 1, 1), dt.date(2025, 1, 2), None, None),
                                          (2, "F", None, dt.date(2025, 1, 1), dt.date(2025, 1, 2), None, None)])
    sessions = table(spark, "sessions", [(10, "a", 1, None, None, None), (11, "b", 1, None, None, None),
                                         (12, "c", 1, None, None, None)])
    votes = table(spark, "participant_session", [(1, 11, 4), (2, 10, 4), (3, 12, None), (4, 10, 4)])
    got = {r["event_id"]: tuple(r)[1:] for r in P.event_rating_summary(events, sessions, votes).collect()}
    assert got == {1: (3, 2, 3, 4.0, 10), 2: (0, 0, 0, None, None)}


def test_shared_addresses_ignore_case_and_white_space(spark):
    users = table(spark, "users", [(1, None, None, None, " Ana@Example.org"), (2, None, None, None, "ana@example.org\t"),
                                   (3, None, None, None, "   "), (4, None, None, None, None),
                                   (5, None, None, None, "bo@example.org")])
    got = [tuple(r) for r in P.shared_email_addresses(users).collect()]
    assert got == [("ana@example.org", 2, [1, 2])]


def test_overlaps_exclude_touching_sessions(spark):
    sessions = table(spark, "sessions", [
        (1, "a", 1, "2025-06-10 09:00:00", "2025-06-10 10:00:00", None),
        (2, "b", 1, "2025-06-10 10:00:00", "2025-06-10 11:00:00", None),
        (3, "c", 1, "2025-06-10 09:30:00", "2025-06-10 12:00:00", None),
        (4, "d", 1, "TBD", "2025-06-10 12:00:00", None),
        (5, "e", 1, "2025-06-10 08:00:00", "2025-06-11 08:00:00", None)])
    votes = table(spark, "participant_session", [(7, s, None) for s in (1, 2, 3, 4, 5)] + [(7, 1, 5)])
    got = sorted(tuple(r) for r in P.session_overlap_conflicts(votes, sessions).collect())
    assert got == [(7, 1, 3, 30), (7, 1, 5, 60), (7, 2, 3, 60), (7, 2, 5, 60), (7, 3, 5, 150)]


def test_attendance_capacity_null_stays_null(spark):
    events = table(spark, "conf_events", [(1, "E", None, dt.date(2025, 1, 1), dt.date(2025, 1, 2), None, 1),
                                          (2, "F", None, dt.date(2025, 1, 1), dt.date(2025, 1, 2), None, None)])
    regs = table(spark, "participant_event", [(1, 5), (1, 5), (1, 6), (2, 5)])
    sessions = table(spark, "sessions", [(10, "a", 1, None, None, None)])
    votes = table(spark, "participant_session", [(5, 10, None), (5, 10, 3), (9, 99, 1)])
    got = {r["event_id"]: tuple(r)[1:] for r in P.event_attendance_summary(events, regs, votes, sessions).collect()}
    assert got == {1: (1, 2, 2, 1, True), 2: (None, 1, 0, 0, None)}


def test_rebuild_copies_current_title_and_rate(spark):
    info = table(spark, "session_speaker_info", [(1, "old", 2.0, 10), (1, "old", 2.0, 10), (9, "keep", 4.0, 11)])
    sessions = table(spark, "sessions", [(1, "New title", 1, None, None, None)])
    got = sorted(tuple(r) for r in P.rebuild_session_speaker_info(info, sessions).collect())
    assert got == [(1, "New title", None, 10), (1, "New title", None, 10), (9, "keep", 4.0, 11)]
