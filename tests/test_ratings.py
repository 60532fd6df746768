import pandas as pd
from pyspark.sql import functions as F

from podium.operators import ratings as R
from podium.operators.ranking import top_n_per_group
from tests.conftest import table


def test_mean_ignores_null_votes(spark):
    votes = table(spark, "participant_session", [(1, 7, 5), (2, 7, 4), (3, 7, None), (4, 8, None)])
    rows = {r["session_id"]: (r["session_rate"], r["n_ratings"]) for r in R.session_mean_rating(votes).collect()}
    assert rows == {7: (4.5, 2)}


def test_refresh_keeps_rows_without_votes_and_adds_none(spark):
    sessions = table(spark, "sessions", [(1, "A", 1, None, None, 3.0), (2, "B", 1, None, None, None),
                                         (3, "C", None, "x", "y", 2.0)])
    votes = table(spark, "participant_session", [(1, 1, None), (1, 2, 4), (1, 2, 2), (1, 99, 5), (1, 3, 10)])
    got = {r["id"]: r["session_rate"] for r in R.refresh_session_ratings(sessions, votes).collect()}
    assert got == {1: 3.0, 2: 3.0, 3: 10.0}
    only = {r["id"]: r["session_rate"] for r in R.refresh_session_ratings(sessions, votes, [3, 3, 42]).collect()}
    assert only == {1: 3.0, 2: None, 3: 10.0}


def test_refresh_for_all_ids_equals_full_refresh(spark):
    sessions = table(spark, "sessions", [(i, f"s{i}", 1, None, None, 1.0) for i in range(1, 6)])
    votes = table(spark, "participant_session", [(u, s, (u * s) % 5 + 1) for u in range(6) for s in range(1, 8)])
    full = sorted(R.refresh_session_ratings(sessions, votes).collect())
    listed = sorted(R.refresh_session_ratings(sessions, votes, range(1, 6)).collect())
    assert full == listed


def test_top_speakers_nulls_last_ties_by_id(spark):
    speaker = table(spark, "speaker", [(1, "a", None, None), (2, "b", "x", 4.0), (3, "c", "y", 5.0),
                                       (4, "d", "z", 4.0)])
    got = [(r["rank"], r["speaker_id"]) for r in R.top_speakers(speaker, 3).orderBy("rank").collect()]
    assert got == [(1, 3), (2, 2), (3, 4)]


def test_top_n_per_group_matches_brute_force(spark):
    rows = [(g, i, float((i * 7919) % 13)) for g in range(4) for i in range(g * 40, g * 40 + 30 + g * 20)]
    rows += [(9, i, 1.0) for i in range(1000, 1400)]  # one large group of ties
    df = spark.createDataFrame(rows, "g int, id long, v double")
    got = top_n_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 3, salt_buckets=8)
    got = sorted((r["g"], r["rank"], r["id"]) for r in got.collect())
    pdf = pd.DataFrame(rows, columns=["g", "id", "v"]).sort_values(["g", "v", "id"], ascending=[True, False, True])
    want = sorted((g, rank + 1, i) for g, part in pdf.groupby("g") for rank, i in enumerate(part["id"][:3]))
    assert got == want


def test_merge_totals_does_not_depend_on_split(spark):
    votes = table(spark, "participant_session", [(u, u % 7, (u * 3) % 5 + 1 if u % 11 else None) for u in range(300)])
    one_run = sorted(R.vote_totals(votes).collect())
    totals = spark.createDataFrame([], "session_id bigint, n_ratings bigint, rating_sum bigint")
    for part in range(3):
        totals = R.merge_totals(totals, R.vote_totals(votes.where(F.col("user_id") % 3 == part)))
    assert sorted(totals.collect()) == one_run


def test_drift_flags_null_and_far_rates(spark):
    sessions = table(spark, "sessions", [(1, "a", 1, None, None, None), (2, "b", 1, None, None, 4.0),
                                         (3, "c", 1, None, None, 3.0), (4, "d", 1, None, None, 1.0)])
    votes = table(spark, "participant_session", [(1, 1, 3), (1, 2, 4), (1, 3, 4), (2, 3, 5)])
    got = sorted(r["id"] for r in R.rating_drift(sessions, "id", "session_rate", votes, "session_id").collect())
    assert got == [1, 3]


def test_rating_pairs_from_text(spark):
    rows = spark.createDataFrame([("1,21,4",), ("2,21,5,x",), ("3,21",), ("4,x,5",), ("5,22,null",)], "value string")
    got = sorted(tuple(r) for r in R.rating_pairs_from_text(rows, "session").collect())
    assert got == [(21, 4), (21, 5)]
    speakers = spark.createDataFrame([("7,3",), ("7,3,1",), ("8,",)], "value string")
    assert [tuple(r) for r in R.rating_pairs_from_text(speakers, "speaker").collect()] == [(7, 3)]

