"""Jobs on places, agendas and shared audiences, and the erasure of users."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from podium.functions.parsing import line_owner
from podium.operators import attendance as A
from podium.operators import registrations as G
from podium.operators.outbox import erase_messages, write_outbox
from podium.operators.session_times import session_times, with_repaired_times
from podium.plans.registrations import IMPORT_REGISTRATIONS_SQL
from podium.session import fresh_work_dir
from podium.sources.snapshots import write_version
from podium.sources.tables import Tables


def event_waiting_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who of the accepted registrants is admitted to their event, and who waits."""
    t = Tables(spark, base_dir)
    accepted = G.accepted_registrations(G.classify_registration_lines(t.registration_lines, t.users))
    return A.event_waiting_list(accepted, t.conf_events)


EVENT_WAITING_LIST_SQL = f"""
WITH a AS ({IMPORT_REGISTRATIONS_SQL}),
f AS (SELECT event_id, user_id, min(line_id) AS line_id FROM a GROUP BY event_id, user_id),
p AS (SELECT f.*, e.capacity, row_number() OVER (PARTITION BY event_id ORDER BY line_id) AS place
      FROM f JOIN conf_events e ON e.id = f.event_id)
SELECT event_id, user_id, line_id, place,
       CASE WHEN capacity IS NULL OR place <= capacity THEN 'admitted' ELSE 'waiting' END AS status FROM p
"""


def personal_agendas(spark: SparkSession, base_dir: str, run_key: str = "agendas", outbox: str | None = None) -> DataFrame:
    """Agendas without clashes; each user's goes to the outbox, once per run key."""
    t = Tables(spark, base_dir)
    agendas = A.personal_agendas(t.participant_session, t.sessions, t.users)
    write_outbox(A.agenda_messages(agendas, t.sessions, t.users, run_key), outbox or fresh_work_dir(spark, "outbox"))
    return agendas


def related_sessions(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """People who chose this session also chose."""
    return A.related_sessions(Tables(spark, base_dir).participant_session, k)


RELATED_SESSIONS_SQL = """
WITH c AS (SELECT DISTINCT user_id, session_id FROM participant_session),
n AS (SELECT session_id, count(user_id) AS n FROM c GROUP BY session_id),
p AS (SELECT a.session_id, b.session_id AS related_session_id, count(*) AS n_common
      FROM c a JOIN c b ON a.user_id = b.user_id AND a.session_id <> b.session_id GROUP BY ALL),
s AS (SELECT p.*, n_common / (x.n + y.n - n_common) AS similarity
      FROM p JOIN n x ON x.session_id = p.session_id JOIN n y ON y.session_id = p.related_session_id)
SELECT session_id, (row_number() OVER (PARTITION BY session_id ORDER BY similarity DESC, related_session_id))::INT AS rank,
       related_session_id, n_common, similarity FROM s
QUALIFY rank <= 5
"""

def repair_session_times(spark: SparkSession, base_dir: str, withheld: str = "id % 10 in (7, -7)",
                         target_root: str | None = None) -> DataFrame:
    """When sessions start and end, told from live activity where the text is unusable.

    The times of ``withheld`` sessions (a SQL condition) are estimated whatever their text, to measure the
    error. The sessions table with its unusable times replaced is written below ``target_root``.
    """
    t = Tables(spark, base_dir, target_root)
    path = f"{fresh_work_dir(spark, 'session-times')}/times"
    sessions = t.sessions
    times = session_times(sessions, t.session_activity, F.expr(withheld))
    times.write.parquet(path)
    times = spark.read.schema(times.schema).parquet(path)
    write_version(with_repaired_times(sessions, times), f"{target_root or fresh_work_dir(spark, 'repaired')}/sessions")
    return times


# Where each table names a user.
USER_COLUMNS = {"users": "id", "user_info": "user_id", "participant": "id", "participant_session": "user_id",
                "participant_event": "user_id"}


def erase_users(spark: SparkSession, base_dir: str, ids: Iterable[int] | None = None, target_root: str | None = None,
                outbox: str | None = None) -> DataFrame:
    """Erase users' personal data; without ``ids``, that of all guests.

    Each table is written without their rows as a new complete version below
    ``target_root``, where jobs given that folder read it. Their messages leave
    the outbox (by default the one in ``target_root``). Returns how many
    rows each table had and lost. Older versions and the given tables stay on
    disk until their owner deletes them.
    """
    t = Tables(spark, base_dir, target_root)
    target_root = target_root or fresh_work_dir(spark, "erased")
    if ids is None:
        chosen = t.users.where(F.lower("dtype") == "guest").select(F.col("id").alias("_erased"))
    else:
        chosen = spark.createDataFrame([(i,) for i in ids], "_erased long")
    path = f"{fresh_work_dir(spark, 'erased-ids')}/ids"  # fixed before the users table changes
    chosen.where("_erased is not null").distinct().write.parquet(path)
    chosen = spark.read.schema("_erased long").parquet(path)
    owners = {name: F.col(column) for name, column in USER_COLUMNS.items()} | {"registration_lines": line_owner()}
    counts = []
    for name, owner in owners.items():
        rows = getattr(t, name)
        marked = rows.withColumn("_owner", owner).join(chosen, F.col("_owner") == F.col("_erased"), "left")
        counts.append(marked.agg(F.count("*").alias("n_rows"), F.count("_erased").alias("n_removed"))
                      .select(F.lit(name).alias("table_name"), "n_rows", "n_removed"))
        counts[-1] = spark.createDataFrame(counts[-1].collect(), counts[-1].schema)  # one row
        write_version(marked.where("_erased is null").select(rows.columns), f"{target_root}/{name}")
    erase_messages(chosen.select(F.col("_erased").alias("user_id")), outbox or f"{target_root}/outbox")
    result = counts[0]
    for more in counts[1:]:
        result = result.unionByName(more)
    return result
