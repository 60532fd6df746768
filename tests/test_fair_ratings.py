import random

import numpy as np
import pytest

from podium.operators.fair_ratings import fair_session_ratings, through_users
from tests.conftest import table


def test_effects_minimise_the_penalised_error(spark):
    draw = random.Random(5)
    votes = [(draw.randrange(12), min(draw.randrange(9), draw.randrange(9)), draw.choice([None, 1, 2, 3, 4, 5, 55]))
             for _ in range(150)]
    rated = [v for v in votes if v[2] is not None]
    mean = np.mean([r for _, _, r in rated])
    design = np.zeros((len(rated), 21))
    for i, (user, session, _) in enumerate(rated):
        design[i, session] = design[i, 9 + user] = 1
    effects = np.linalg.solve(design.T @ design + 10 * np.eye(21), design.T @ (np.array([r for *_, r in rated]) - mean))
    got = {r.session_id: (r.n_votes, r.fair_rate) for r in fair_session_ratings(table(spark, "participant_session", votes)).collect()}
    assert set(got) == {s for _, s, _ in rated}
    for session, (n_votes, rate) in got.items():
        assert n_votes == sum(s == session for _, s, _ in rated)
        assert rate == pytest.approx(mean + effects[session], abs=1e-8)


def test_no_votes(spark):
    assert fair_session_ratings(table(spark, "participant_session", [(1, 2, None)])).count() == 0


def test_votes_go_to_their_users_once(spark):
    parts = spark.createDataFrame([(1, 7, 1, 2.0), (2, 7, 1, 4.0), (1, 8, 2, 6.0)], "session_id long, user_id long, n long, part double")
    back = through_users(parts, 10.0)
    assert {r.session_id: r.back for r in back.collect()} == pytest.approx({1: 6 / 12 + 2 * 6 / 12, 2: 6 / 12})
    assert "Join" not in back._jdf.queryExecution().executedPlan().toString()
