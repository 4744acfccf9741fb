"""Friend recommendation over the adjacency-list table: who should know whom.

For every user the job ranks the people they are not yet friends with by the number of
friends they share, and keeps the ten best (ties by smaller id).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import graph as g
from quarry.operators.communities import communities
from quarry.session import checkpoint_frame, fresh_dir, stored_frame
from quarry.sources.files import write_lines
from quarry.sources.tables import friend_lists

TOP_N = 10
# The users followed by the spot-check report: the twenty hub accounts 1000, 1007, ..., 1133.
SPOT_CHECK_USERS = [1000 + 7 * i for i in range(20)]


def accepted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Friend lines whose pieces are all integers, as (user_id, ids)."""
    accepted, _ = g.parse_lines(friend_lists(spark, data_dir))
    return accepted


def parse_friend_lists(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """One friend array per user; lines with a non-integer id are written to quarantine."""
    accepted, quarantined = g.parse_lines(friend_lists(spark, data_dir))
    quarantined.write.parquet(quarantine_dir or fresh_dir(spark, "friend_lists_quarantine"))
    return g.merge_lists(accepted)


def friend_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who is friends with whom: undirected pairs (a < b), either side listing the other."""
    return g.friend_edges(g.links(accepted_lines(spark, data_dir)))


def mutual_friend_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every pair of users, how many users list both of them."""
    link_rows = stored_frame(g.links(accepted_lines(spark, data_dir)), "links")
    return g.mutual_counts(link_rows, tasks=g.pair_tasks(link_rows))


def friend_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-friend sharing at least one friend with a user, with the count, both ways."""
    lists = g.short_lists(accepted_lines(spark, data_dir))
    return g.scored_candidates(lists.select("user_id", F.explode("_xs").alias("friend")), subs=lists)


def _write_recommendations(recommended: DataFrame, out: str) -> None:
    """One text line per user, in user order: the id, a tab and the recommended ids, comma-joined."""
    write_lines(g.recommendation_lines(recommended), F.col("line"), out, [F.col("user_id")])


def recommend_friends(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = TOP_N) -> DataFrame:
    """For every user, the ten non-friends sharing the most friends (ties by smaller id), also
    written as text lines in user order.

    The recommendations are checkpointed first: the ordered write samples its input for range
    bounds and then reads it again, which would otherwise compute them twice.
    """
    recommended = checkpoint_frame(g.recommend(accepted_lines(spark, data_dir), n))
    _write_recommendations(recommended, out_dir or fresh_dir(spark, "friend_recommendations"))
    return recommended


def friend_recommendations_with_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-ten recommendations of every user who has one, with each candidate's number
    of shared friends beside its id."""
    return g.best_candidates(stored_frame(g.links(accepted_lines(spark, data_dir)), "links"), TOP_N)


def recommendations_for_users(spark: SparkSession, data_dir: str, user_ids: Sequence[int] = tuple(SPOT_CHECK_USERS),
                              n: int = TOP_N) -> DataFrame:
    """Recommendations of the given users only (the spot-check users), computed from their neighbourhoods, by id."""
    users = spark.createDataFrame([(u,) for u in user_ids], "user_id bigint")
    return g.recommend_for(accepted_lines(spark, data_dir), users, n).orderBy("user_id")


def write_friend_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = TOP_N) -> DataFrame:
    """Write ``user<TAB>id,id`` lines in user order and return (user_id, line) as written."""
    out = out_dir or fresh_dir(spark, "friend_recommendations")
    recommend_friends(spark, data_dir, out, n)
    written = spark.read.text(out)
    return written.select(F.substring_index("value", "\t", 1).cast("bigint").alias("user_id"),
                          F.col("value").alias("line"))


def friend_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The community of every user, named by its smallest id: many friendships inside, few between.

    Users without friends are alone.
    """
    accepted = accepted_lines(spark, data_dir)
    found = communities(stored_frame(g.friend_edges(g.links(accepted)), "friendships"))
    return (g.user_ids(accepted).join(found.withColumnRenamed("id", "user_id"), "user_id", "full_outer")
            .select("user_id", F.coalesce("community", "user_id").alias("community_id")))


def evaluate_friend_recommendations(spark: SparkSession, data_dir: str, n: int = TOP_N, hidden: int = 10) -> DataFrame:
    """How many hidden friendships the first 1 to ``n`` recommendations bring back, with precision and recall.

    A friendship is hidden from both lists when its two ids add up to a multiple of ``hidden``.
    """
    return g.recommendation_quality(g.links(accepted_lines(spark, data_dir)), n, hidden)


# DuckDB statements of the same results.

_LISTS = r"""
raw AS (SELECT user_id, [trim(p) FOR p IN string_split(coalesce(friends, ''), ',') IF trim(p) <> ''] AS pieces
        FROM friend_lists),
ok AS (SELECT user_id, pieces FROM raw
       WHERE len([p FOR p IN pieces IF NOT regexp_full_match(p, '[+-]?[0-9]+')
                                    OR try_cast(p AS BIGINT) IS NULL]) = 0),
users AS (SELECT DISTINCT user_id FROM ok),
e AS (SELECT DISTINCT user_id, f FROM (SELECT user_id, CAST(unnest(pieces) AS BIGINT) AS f FROM ok)
      WHERE f <> user_id)
"""

PARSE_FRIEND_LISTS_SQL = f"""
WITH {_LISTS}
SELECT u.user_id, coalesce(list(f ORDER BY f) FILTER (WHERE f IS NOT NULL), []) AS friends
FROM users u LEFT JOIN e USING (user_id) GROUP BY u.user_id
"""

FRIEND_EDGES_SQL = f"""
WITH {_LISTS}
SELECT DISTINCT least(user_id, f) AS a, greatest(user_id, f) AS b FROM e
"""

MUTUAL_FRIEND_COUNTS_SQL = f"""
WITH {_LISTS}
SELECT p.f AS a, q.f AS b, count(*) AS n FROM e p JOIN e q ON p.user_id = q.user_id AND p.f < q.f
GROUP BY 1, 2
"""

FRIEND_CANDIDATES_SQL = f"""
WITH {_LISTS},
edges AS (SELECT DISTINCT least(user_id, f) AS a, greatest(user_id, f) AS b FROM e),
m AS (SELECT p.f AS a, q.f AS b, count(*) AS n FROM e p JOIN e q ON p.user_id = q.user_id AND p.f < q.f
      GROUP BY 1, 2),
k AS (SELECT * FROM m ANTI JOIN edges USING (a, b))
SELECT a AS user_id, b AS candidate_id, n AS mutual FROM k
UNION ALL SELECT b, a, n FROM k
"""

RECOMMEND_FRIENDS_SQL = f"""
WITH c AS ({FRIEND_CANDIDATES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mutual DESC, candidate_id) AS rn FROM c),
top AS (SELECT user_id, list(candidate_id ORDER BY rn) AS recommendations FROM r WHERE rn <= {TOP_N}
        GROUP BY user_id),
{_LISTS}
SELECT coalesce(u.user_id, top.user_id) AS user_id, coalesce(top.recommendations, []) AS recommendations
FROM users u FULL OUTER JOIN top ON u.user_id = top.user_id
"""

RECOMMENDATIONS_FOR_USERS_SQL = f"""
SELECT * FROM ({RECOMMEND_FRIENDS_SQL})
WHERE user_id IN ({", ".join(str(u) for u in SPOT_CHECK_USERS)})
"""

FRIEND_RECOMMENDATIONS_WITH_SCORES_SQL = f"""
WITH c AS ({FRIEND_CANDIDATES_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY mutual DESC, candidate_id) AS rn FROM c)
SELECT user_id, list({{'candidate_id': candidate_id, 'mutual': mutual}} ORDER BY rn) AS recommendations
FROM r WHERE rn <= {TOP_N} GROUP BY user_id
"""

WRITE_FRIEND_RECOMMENDATIONS_SQL = f"""
SELECT user_id, CAST(user_id AS VARCHAR) || chr(9) || array_to_string(recommendations, ',') AS line
FROM ({RECOMMEND_FRIENDS_SQL})
"""

EVALUATE_FRIEND_RECOMMENDATIONS_SQL = f"""
WITH {_LISTS},
edges AS (SELECT DISTINCT least(user_id, f) AS a, greatest(user_id, f) AS b FROM e),
hidden AS (SELECT * FROM edges WHERE (a + b) % 10 = 0), shown AS (SELECT * FROM edges WHERE (a + b) % 10 <> 0),
v AS (SELECT * FROM e WHERE (user_id + f) % 10 <> 0),
m AS (SELECT p.f AS a, q.f AS b, count(*) AS mutual FROM v p JOIN v q ON p.user_id = q.user_id AND p.f < q.f GROUP BY 1, 2),
k AS (SELECT * FROM m ANTI JOIN shown USING (a, b)),
c AS (SELECT a, b, a AS user_id, b AS candidate_id, mutual FROM k UNION ALL SELECT a, b, b, a, mutual FROM k),
r AS (SELECT a, b, row_number() OVER (PARTITION BY user_id ORDER BY mutual DESC, candidate_id) AS rn FROM c),
h AS (SELECT r.rn, hidden.a IS NOT NULL AS hit FROM r LEFT JOIN hidden USING (a, b) WHERE rn <= {TOP_N}),
t AS (SELECT n, count(rn) AS recommended, count(rn) FILTER (WHERE hit) AS hits
      FROM range(1, {TOP_N + 1}) x(n) LEFT JOIN h ON rn <= n GROUP BY n)
SELECT CAST(n AS INTEGER) AS n, recommended, hits, hits / nullif(recommended, 0) AS precision,
       hits / nullif(2 * (SELECT count(*) FROM hidden), 0) AS recall FROM t
"""
