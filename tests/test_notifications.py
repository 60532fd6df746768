import datetime as dt
import re

from podium.operators import notifications as N, shares
from podium.operators.outbox import new_messages, read_outbox, write_outbox
from tests.conftest import table

# People, addresses and events below are made up for the test.


def events(spark, days):
    return table(spark, "conf_events", [(i, f"E{i}", None, d, d, "Hall", None) for i, d in enumerate(days, 1)])


def test_events_due_has_no_lower_bound(spark):
    e = events(spark, [dt.date(2024, 1, 1), dt.date(2024, 1, 4), dt.date(2024, 1, 5)])
    got = sorted(r["id"] for r in N.events_due(e, "2024-01-03 00:00:00").collect())
    assert got == [1, 2]
    got = sorted(r["id"] for r in N.events_due(e, "2024-01-03 00:00:00", not_before_today=True).collect())
    assert got == [2]


def schedule_tables(spark):
    e = events(spark, [dt.date(2025, 6, 10)])
    sessions = table(spark, "sessions", [(21, "Opening", 1, "2025-06-10 09:00:00", "2025-06-10 10:00:00", None),
                                         (22, "Lab", 1, "TBD", None, None)])
    users = table(spark, "users", [(1, "PARTICIPANT", "mcDonald van", "Lee", "ana@example.org"),
                                   (2, None, None, "Kim", "bo@example.org")])
    votes = table(spark, "participant_session", [(1, 21, None), (1, 22, 4), (2, 21, 5), (3, 21, 5)])
    return votes, sessions, e, users


def test_reminders_one_per_registration_stored_once(spark, scratch):
    votes, sessions, e, users = schedule_tables(spark)
    rows = N.event_reminders(votes, sessions, e, users, "2025-06-09 09:00:00")
    got = sorted((r["user_id"], r["session_id"], r["greeting_name"], r["start_time"]) for r in rows.collect())
    assert got == [(1, 21, "McDonald van", dt.datetime(2025, 6, 10, 9)), (1, 22, "McDonald van", None),
                   (2, 21, "", dt.datetime(2025, 6, 10, 9))]
    body = rows.where("user_id = 1").first()["body"]
    assert "McDonald van" in body and "E1" in body and "2025-06-10" in body and "Opening" not in body
    outbox = f"{scratch}/outbox"
    write_outbox(N.reminder_messages(rows, "r1"), outbox)
    write_outbox(N.reminder_messages(rows, "r1"), outbox)
    assert read_outbox(spark, outbox).count() == 2
    write_outbox(N.reminder_messages(rows, "r2"), outbox)
    assert read_outbox(spark, outbox).count() == 4


def test_announcement_unknown_event_gives_no_rows(spark):
    e = events(spark, [dt.date(2025, 6, 10)])
    users = table(spark, "users", [(1, None, "Ana", "Lee", "ana@example.org")])
    participant = table(spark, "participant", [(1,), (1,), (5,)])
    assert N.event_announcements(e, users, participant, 99).count() == 0
    rows = N.event_announcements(e, users, participant, 1).collect()
    assert len(rows) == 2 and all("Hall" in r["body"] and "2025-06-10" in r["body"] for r in rows)


def test_export_lines_round_trip(spark, data_root, scratch):
    import csv
    import io

    from podium.plans import notifications as NP
    from podium.sources.tables import Tables
    base = f"{data_root}/odd"
    lines = [r["line"] for r in NP.export_reminders_text(spark, base, folder=f"{scratch}/export").collect()]
    t = Tables(spark, base)
    rows = N.event_reminders(t.participant_session, t.sessions, t.conf_events, t.users).collect()

    def text(v, fmt=None):
        if v is None:
            return ""
        return v.strftime(fmt) if fmt else str(v)

    want = sorted([text(r["user_id"]), text(r["email"]), text(r["event_id"]), text(r["event_title"]),
                   text(r["start_day"], "%Y-%m-%d"), text(r["session_id"]), text(r["session_title"]),
                   text(r["start_time"], "%Y-%m-%d %H:%M:%S")] for r in rows)
    got = sorted(next(csv.reader(io.StringIO(line, newline=""))) for line in lines)
    assert len(lines) == len(rows) and got == want
    assert len(spark.read.text(f"{scratch}/export").collect()) >= len(lines)


def test_reminders_and_contacts_deal_fixed_shares_to_tasks(spark, monkeypatch):
    monkeypatch.setattr(shares, "ROWS_PER_TASK", 1)
    users = table(spark, "users", [(i, None, "A", "B", None) for i in range(4)])
    votes = table(spark, "participant_session", [(i, 7, 5) for i in range(4)])
    schedule = N.attendee_schedule(votes, table(spark, "sessions", []), table(spark, "conf_events", []), users)
    contacts = N.participant_contacts(users, table(spark, "participant", [(i,) for i in range(4)]))
    for rows in (schedule, contacts):
        assert re.search(r"RepartitionByExpression \[user_id#\d+L?\], 9", rows._jdf.queryExecution().analyzed().toString())


def test_outbox_deals_fixed_shares_of_messages_to_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(shares, "ROWS_PER_TASK", 1)
    messages = spark.range(20).selectExpr("cast(id as string) as message_id")
    new = new_messages(messages, f"{scratch}/outbox")
    assert re.search(r"RepartitionByExpression \[message_id#\d+\], 21", new._jdf.queryExecution().analyzed().toString())
