"""Jobs on user accounts: merging those of one person, and handing out what is stored about one."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, functions as F

from podium.operators import accounts as A
from podium.plans.attendance import USER_COLUMNS
from podium.session import fresh_work_dir
from podium.sources.files import write_text_lines
from podium.sources.snapshots import write_version
from podium.sources.tables import Tables


def merge_user_accounts(spark: SparkSession, base_dir: str, target_root: str | None = None) -> DataFrame:
    """Merge accounts that share an email address into the one with the lowest id.

    Every table that names a user is written as a new complete version below ``target_root``,
    and ``merged_accounts`` there records which id replaced which. ``users`` comes last: a
    run that stopped midway finds the same groups again, and replacing ids twice changes nothing.
    """
    t = Tables(spark, base_dir, target_root)
    target_root = target_root or fresh_work_dir(spark, "merged")
    users, found = t.users, A.shared_accounts(t.users)
    path = f"{fresh_work_dir(spark, 'shared-accounts')}/groups"  # fixed before the users table changes
    found.write.parquet(path)
    groups = spark.read.schema(found.schema).parquet(path)
    replaced = groups.select(F.explode("merged_ids").alias("old_id"), F.col("user_id").alias("new_id"))
    write_version(replaced, f"{target_root}/merged_accounts")
    for name, column in USER_COLUMNS.items():
        if name != "users":
            write_version(A.with_new_ids(getattr(t, name), column, replaced), f"{target_root}/{name}")
    kept = A.merged_users(users, groups, replaced)
    write_version(kept, f"{target_root}/users")
    after = Tables(spark, base_dir, target_root)
    votes = (after.participant_session.join(groups.select("user_id"), "user_id", "left_semi").groupBy("user_id")
             .agg(F.count_distinct("session_id").alias("n_sessions"), F.count("rating").alias("n_votes")))
    names = after.users.select(F.col("id").alias("user_id"), "first_name", "last_name", "email")
    return groups.select("user_id", "merged_ids").join(names, "user_id").join(votes, "user_id", "left").select(
        "user_id", "merged_ids", "first_name", "last_name", "email",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_sessions", "n_votes")])


MERGE_USER_ACCOUNTS_SQL = r"""
WITH u AS (SELECT *, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS address FROM users),
g AS (SELECT address, min(id) AS user_id, list_sort(list(id))[2:] AS merged_ids,
             arg_min(first_name, id) FILTER (WHERE regexp_matches(first_name, '\S')) AS f,
             arg_min(last_name, id) FILTER (WHERE regexp_matches(last_name, '\S')) AS l
      FROM u WHERE address <> '' GROUP BY address HAVING count(*) > 1),
p AS (SELECT coalesce(m.new_id, s.user_id) AS user_id, session_id, rating
      FROM participant_session s LEFT JOIN (SELECT unnest(merged_ids) AS old_id, user_id AS new_id FROM g) m ON m.old_id = s.user_id)
SELECT g.user_id, g.merged_ids, coalesce(g.f, k.first_name) AS first_name, coalesce(g.l, k.last_name) AS last_name, k.email,
       (SELECT count(DISTINCT session_id) FROM p WHERE p.user_id = g.user_id) AS n_sessions,
       (SELECT count(rating) FROM p WHERE p.user_id = g.user_id) AS n_votes
FROM g JOIN users k ON k.id = g.user_id
"""


def export_user_data(spark: SparkSession, base_dir: str, ids: Iterable[int] | None = None, output: str | None = None,
                     target_root: str | None = None) -> DataFrame:
    """Everything stored about each user (default: all), also written as one JSON line each into ``output``.

    With ``target_root``, tables that other jobs have changed there are read in their latest version.
    """
    t = Tables(spark, base_dir, target_root)
    users = t.users
    if ids is not None:
        users = users.join(spark.createDataFrame([(i,) for i in set(ids)], "id long"), "id", "left_semi")
    records = A.user_records(users, t.user_info, t.participant, t.participant_session, t.participant_event, t.sessions,
                             t.registration_lines)
    as_json = F.to_json(F.struct(*records.columns), {"ignoreNullFields": "false"})
    write_text_lines(records.select(as_json.alias("line")), output or f"{fresh_work_dir(spark, 'user-data')}/records")
    return records


EXPORT_USER_DATA_SQL = r"""
WITH r AS (SELECT p.user_id, list({'session_id': p.session_id, 'title': s.title, 'rating': p.rating}
                                  ORDER BY p.session_id, p.rating NULLS FIRST) AS registrations
           FROM participant_session p LEFT JOIN sessions s ON s.id = p.session_id GROUP BY p.user_id),
e AS (SELECT user_id, list(event_id ORDER BY event_id) AS event_ids FROM participant_event GROUP BY user_id),
o AS (SELECT line_id, line, split_part(CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END, ',', 1) AS id
      FROM registration_lines),
l AS (SELECT TRY_CAST(id AS BIGINT) AS user_id, list(line ORDER BY line_id) AS lines
      FROM o WHERE regexp_full_match(id, '[+-]?[0-9]+') GROUP BY 1)
SELECT u.id AS user_id, dtype, first_name, last_name, email,
       u.id IN (SELECT user_id FROM user_info) AS gets_digests, u.id IN (SELECT id FROM participant) AS is_participant,
       coalesce(registrations, []) AS registrations, coalesce(event_ids, []) AS event_ids, coalesce(lines, []) AS lines
FROM users u LEFT JOIN r ON r.user_id = u.id LEFT JOIN e ON e.user_id = u.id LEFT JOIN l ON l.user_id = u.id
"""
