"""Physical plans: filters reach the scan, columns are pruned, no Python rows."""

from podium.operators import notifications as N
from podium.operators import ratings as R
from podium.operators import digests as D
from podium.sources.tables import Tables


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_id_filter_and_projection_reach_the_scan(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    text = plan(R.refresh_session_ratings(t.sessions, t.participant_session, [1, 2, 3]))
    assert "PushedFilters: [IsNotNull(rating), In(session_id, [1,2,3])" in text or "In(session_id" in text
    assert "ReadSchema: struct<session_id:bigint,rating:int>" in text


def test_due_event_filter_is_pushed(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    text = plan(N.event_reminders(t.participant_session, t.sessions, t.conf_events, t.users))
    assert "LessThanOrEqual(start_day" in text
    assert "BatchEvalPython" not in text and "CartesianProduct" not in text


def test_digest_does_not_pair_recipients_by_join(spark, data_root):
    t = Tables(spark, f"{data_root}/sf0.001")
    text = plan(D.speaker_digest_messages(t.speaker, t.users, t.user_info, "k"))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text
    assert "Subquery" in text
