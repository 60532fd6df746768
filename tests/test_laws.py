"""Rerun and restart laws of the writing jobs."""

from pyspark.sql import functions as F

from podium.operators import ratings as R
from podium.plans import notifications as NP
from podium.sources.tables import read_table
from podium.streaming.ratings import StreamingRatingRefresh
from tests.conftest import table

# Registration lines below are made up for the test.
HEADER = "id,name,surname,email,session_id,chairNumber,zone,eventId"


def test_stream_rating_refresh_equals_batch_refresh(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    votes = read_table(spark, base, "participant_session")
    sessions = read_table(spark, base, "sessions")
    source = f"{scratch}/votes"
    job = StreamingRatingRefresh(f"{scratch}/job")
    for part in range(3):
        votes.where(F.pmod(F.col("user_id"), F.lit(3)) == part).write.parquet(f"{source}/p{part}")
        job.start(spark, f"{source}/*", max_files_per_trigger=1).awaitTermination()
    got = sorted(tuple(r) for r in job.compact(spark, sessions).collect())
    want = sorted(tuple(r) for r in R.refresh_session_ratings(sessions, votes).collect())
    assert got == want


def test_daily_outbox_rerun_adds_nothing(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    outbox = f"{scratch}/outbox"
    first_rows = NP.daily_outbox_run(spark, base, outbox=outbox).collect()
    second_rows = NP.daily_outbox_run(spark, base, outbox=outbox).collect()
    assert len(first_rows) == len(second_rows) == 4
    first = {r["kind"]: r["n_messages"] for r in first_rows}
    second = {r["kind"]: r["n_messages"] for r in second_rows}
    assert first == second and set(first) == {"reminder", "announcement", "session_digest", "speaker_digest"}
    assert spark.read.parquet(outbox).count() == sum(first.values())


def test_compaction_then_more_votes(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    votes = read_table(spark, base, "participant_session")
    sessions = read_table(spark, base, "sessions")
    source = f"{scratch}/votes"
    job = StreamingRatingRefresh(f"{scratch}/job")
    votes.where("user_id % 2 = 0").write.parquet(f"{source}/a")
    job.start(spark, f"{source}/*").awaitTermination()
    job.compact(spark, sessions)
    votes.where("user_id % 2 = 1").write.parquet(f"{source}/b")
    job.start(spark, f"{source}/*").awaitTermination()
    got = sorted(tuple(r) for r in job.sessions(spark, sessions).collect())
    assert got == sorted(tuple(r) for r in R.refresh_session_ratings(sessions, votes).collect())
    assert sorted(tuple(r) for r in job.compact(spark, sessions).collect()) == got
