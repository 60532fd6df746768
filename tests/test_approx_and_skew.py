from pyspark.sql import functions as F

from podium.operators import approx as X
from podium.sources.tables import read_table


def test_distinct_estimates_within_bounds(spark, data_root):
    votes = read_table(spark, f"{data_root}/sf0.01", "participant_session")
    approx = X.approx_distinct_per_key(votes, "session_id", "user_id", "a")
    exact = votes.groupBy("session_id").agg(F.count_distinct("user_id").alias("e"))
    rows = approx.join(exact, "session_id", "full_outer").collect()
    assert all(r["a"] is not None and r["e"] is not None for r in rows)
    err = [abs(r["a"] - r["e"]) for r in rows]
    assert all(e <= max(2, 0.10 * r["e"]) for e, r in zip(err, rows))
    assert sum(e <= max(1, 0.05 * r["e"]) for e, r in zip(err, rows)) >= 0.95 * len(rows)


def test_median_rank_error(spark, data_root):
    votes = read_table(spark, f"{data_root}/sf0.01", "participant_session").where("rating IS NOT NULL")
    med = {r["session_id"]: (r["n"], r["median_rating"]) for r in X.approx_median_rating_per_session(votes).collect()}
    pdf = votes.toPandas()
    for sid, group in pdf.groupby("session_id"):
        n, v = med[sid]
        r = group["rating"]
        assert n == len(r) and v in set(r)
        assert (r < v).sum() <= 0.51 * n and (r <= v).sum() >= 0.49 * n


def test_most_active_sessions_are_counted_exactly(spark, data_root):
    activity = read_table(spark, f"{data_root}/sf0.01", "session_activity").repartition(6)
    counts = activity.where("session_id IS NOT NULL").groupBy("session_id").count().toPandas()
    best = counts.sort_values(["count", "session_id"], ascending=[False, True]).head(10)
    top = X.approx_top_active_sessions(activity, 10).collect()
    assert [(r["rank"], r["session_id"], r["approx_count"]) for r in top] == [
        (i, s, c) for i, (s, c) in enumerate(zip(best["session_id"], best["count"]), 1)]


def within_bounds(pairs):
    """Contract-style check on (approx, exact) pairs."""
    err = [abs(a - e) for a, e in pairs]
    return (all(x <= max(2, 0.10 * e) for x, (_, e) in zip(err, pairs))
            and sum(x <= max(1, 0.05 * e) for x, (_, e) in zip(err, pairs)) >= 0.95 * len(pairs))


def test_distinct_users_per_event_within_bounds(spark, data_root):
    regs = read_table(spark, f"{data_root}/sf0.01", "participant_event")
    approx = X.approx_distinct_per_key(regs, "event_id", "user_id", "a")
    exact = regs.groupBy("event_id").agg(F.count_distinct("user_id").alias("e"))
    rows = approx.join(exact, "event_id", "full_outer").collect()
    assert all(r["a"] is not None and r["e"] is not None for r in rows)
    assert within_bounds([(r["a"], r["e"]) for r in rows])


def test_median_methods_agree_with_the_rank_rule(spark):
    from tests.conftest import table
    votes = table(spark, "participant_session", [(u, 1, v) for u, v in enumerate([1, 1, 2, 5, 5, 5])]
                  + [(u, 2, v) for u, v in enumerate([55, -1, 3])] + [(9, 3, None), (9, 4, 4)])
    for method in ("counts", "sketch"):
        got = {r["session_id"]: (r["n"], r["median_rating"]) for r in
               X.approx_median_rating_per_session(votes, method=method).collect()}
        assert got[1][0] == 6 and got[1][1] in (2, 5) and got[2] == (3, 3) and got[4] == (1, 4) and 3 not in got


def test_keys_with_few_values_are_counted_exactly(spark):
    rows = spark.range(9000).selectExpr("id % 300 as k", "id as v")
    assert {r.n for r in X.approx_distinct_per_key(rows, "k", "v", "n", rsd=0.05).collect()} == {30}
