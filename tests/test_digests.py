from podium.operators import digests as D
from tests.conftest import table

# Recipients and speakers below are made up for the test.


def test_speaker_digest_names_recipient_and_speakers(spark):
    speaker = table(spark, "speaker", [(1, "Bo", "Kim", 5.0), (2, "Cy", None, 4.0)])
    users = table(spark, "users", [(1, None, "Ana", "Lee", "ana@example.org"), (2, None, None, "Ng", None)])
    info = table(spark, "user_info", [(1,), (1,), (2,), (3,)])
    rows = {r["user_id"]: r for r in D.speaker_digest_messages(speaker, users, info, "k").collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["digest"] == "Bo'Kim and Cy'"
    assert "Ana Lee" in rows[1]["body"] and "Bo'Kim" in rows[1]["body"]
    assert rows[1]["message_id"] != rows[2]["message_id"]


def test_speaker_digest_without_speakers_is_still_sent(spark):
    users = table(spark, "users", [(1, None, "Ana", "Lee", "a@example.org"), (2, None, "Bo", "Kim", "b@example.org")])
    info = table(spark, "user_info", [(1,), (2,)])
    rows = D.speaker_digest_messages(table(spark, "speaker", []), users, info, "k").collect()
    assert len(rows) == 2 and {r["digest"] for r in rows} == {""}


def test_top_sessions_keep_slots_of_sessions_without_speakers(spark):
    sessions = table(spark, "sessions", [(1, "a", 1, None, None, 5.0), (2, "b", 1, None, None, 4.0),
                                         (3, "c", 1, None, None, 3.0)])
    info = table(spark, "session_speaker_info", [(1, "A", 5.0, 20), (1, "A", 5.0, 10), (1, "A", 5.0, 10),
                                                 (2, "B", 4.0, 99), (3, "C", 3.0, 10)])
    speaker = table(spark, "speaker", [(10, "Bo", "Kim", None), (20, "Cy", None, None)])
    got = D.top_sessions_with_speakers(sessions, info, speaker, 2).collect()
    assert [(r["rank"], r["session_id"]) for r in got] == [(1, 1)]
    assert [s["speaker_id"] for s in got[0]["speakers"]] == [10, 10, 20]
    assert got[0]["label"] == "sessionTitle='A', presented by Bo'Kim, Bo'Kim, Cy'"
    users = table(spark, "users", [(1, None, "Ana", "Lee", "a@example.org")])
    msg = D.session_digest_messages(sessions, info, speaker, users, table(spark, "user_info", [(1,)]), "k", 2).first()
    assert msg["session_ids"] == [1] and "Ana Lee" in msg["body"] and "sessionTitle='A'" in msg["body"]
