from podium.plans.nightly import nightly_conference_run
from podium.schemas import TABLES
from tests.conftest import table

# People, sessions and registrations below are made up for the test.


def test_digests_show_imported_votes_and_a_rerun_adds_nothing(spark, scratch):
    given = {
        "users": [(1, None, "A", "B", "a@x")], "user_info": [(1,), (1,), (8,)],
        "sessions": [(10, "Low", 1, None, None, 4.9), (11, "High", 1, None, None, 1.0)],
        "session_speaker_info": [(10, "old", 4.9, 20), (11, "old", 1.0, 20)],
        "speaker": [(20, "S", "T", 1.0), (21, "U", "V", None)], "speaker_ratings": [(20, 4)],
        "participant_session": [(1, 10, 2), (1, 11, 3)],
        "registration_lines": [(1, "f", "1,A,B,a@x,11,2,north,1"), (2, "f", "9,A,B,a@x,11,2,north,1")]}
    for name in TABLES:
        table(spark, name, given.get(name, [])).write.parquet(f"{scratch}/tables/{name}.parquet")
    run = lambda key: sorted(tuple(r) for r in nightly_conference_run(
        spark, f"{scratch}/tables", key, target_root=f"{scratch}/new").collect())
    stored = lambda: (spark.read.parquet(f"{scratch}/new/outbox").count(),
                      spark.read.parquet(f"{scratch}/new/imports/participant_session").count())
    want = [("session_digest", 1, "a@x", [11, 10], 4.0), ("speaker_digest", 1, "a@x", [20, 21], 4.0)]
    assert run("monday") == want and stored() == (2, 1)
    assert run("monday") == want and stored() == (2, 1)
    assert run("tuesday")[0][4] == 13 / 3 and stored() == (4, 2)
