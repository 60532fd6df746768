"""Jobs on tables that other jobs have changed. All people and addresses are made up."""

from podium.operators import reports
from podium.operators.outbox import read_outbox
from podium.plans import attendance, nightly, notifications
from tests.conftest import table

HEADER = "id,name,surname,email,session_id,chairNumber,zone,eventId"
TABLES = {
    "users": [(1, "guest", "Ann", "A", "ann@x.org"), (2, None, "Bo", "B", None), (3, "staff", "Cy", "C", "cy@x.org")],
    "user_info": [(1,)], "participant": [(1,), (2,)], "participant_session": [(1, 7, 5), (2, 7, 5), (2, 7, 4)],
    "participant_event": [(9, 1)],
    "registration_lines": [(1, "f", HEADER), (2, "f", "3,a,b,c,7,1,z,9"), (3, "f", "1,a,b,c,8,1,z,9"), (4, "f", "5,a,b,c,8,1,z,9")],
    "sessions": [(7, "S", 9, "2025-01-01 10:00:00", "2025-01-01 11:00:00", None), (8, "T", 9, None, None, None)],
}


def write_tables(spark, folder):
    from podium.schemas import TABLES as schemas
    for name, rows in TABLES.items():
        table(spark, name, rows).write.parquet(f"{folder}/{name}.parquet")
    spark.sql("select 9L as id, 'E' as title, 'about' as description, date'2025-01-01' as start_day, date'2025-01-02' as end_day, "
              "'here' as location, 5 as capacity").select(schemas["conf_events"].names).write.parquet(f"{folder}/conf_events.parquet")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_no_message_names_an_erased_user(spark, scratch):
    base, root = f"{scratch}/tables", f"{scratch}/root"
    write_tables(spark, base)
    notifications.event_reminders(spark, base, outbox=f"{root}/outbox")
    assert {r.user_id for r in read_outbox(spark, f"{root}/outbox").collect()} == {1, 2}
    want = [("announcement", 2, 9, None, None), ("announcement", 3, 9, "cy@x.org", None),
            ("reminder", 2, 9, None, 1), ("reminder", 3, 9, "cy@x.org", 1)]
    for _ in range(2):  # the second run adds nothing
        assert rows(nightly.erase_import_and_notify(spark, base, event_id=9, target_root=root)) == want
        stored = read_outbox(spark, f"{root}/outbox")
        assert {r.user_id for r in stored.collect()} == {2, 3}
        assert stored.count() == stored.select("message_id").distinct().count() == 4
    contacts = notifications.participant_contacts(spark, base, target_root=root)
    assert sorted(r.user_id for r in contacts.collect()) == [2, 3]
    assert {r.n_removed for r in attendance.erase_users(spark, base, target_root=root).collect()} == {0}


def test_overlaps_of_sessions_of_any_length(spark):
    spans = {1: ("2025-01-01 10:00:00", "2025-01-01 11:00:00"), 2: ("2025-01-01 10:30:00", "9999-12-31 00:00:00"),
             3: ("1970-01-01 00:00:00", "9999-01-01 00:00:00"), 4: ("2025-01-01 11:00:00", "2025-01-01 11:30:00"),
             5: ("2025-06-01 00:00:00", "2025-06-09 00:00:00"), 6: ("2025-06-08 23:59:00", "2025-06-09 07:00:00")}
    sessions = table(spark, "sessions", [(i, "", 1, s, e, None) for i, (s, e) in spans.items()])
    votes = table(spark, "participant_session", [(u, i, None) for u in (1, 2) for i in spans if i != 3 or u == 1])
    want = sorted((u, a, b) for u in (1, 2) for a in spans for b in spans
                  if a < b and (u == 1 or 3 not in (a, b)) and spans[a][0] < spans[b][1] and spans[b][0] < spans[a][1])
    found = reports.session_overlap_conflicts(votes, sessions)
    assert sorted((r.user_id, r.session_a, r.session_b) for r in found.collect()) == want
    assert {r.overlap_minutes for r in found.where("session_a = 5 and session_b = 6").collect()} == {1}
