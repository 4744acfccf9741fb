"""Basket analysis over browsing sessions: frequent itemsets, association rules, co-purchases.

Each session line is a basket of item codes. Tokens are maximal runs of characters other than
ASCII white space, so runs of blanks, tabs and the trailing blank separate nothing; case is
kept. A basket is the set of its tokens, and a repeated line is a separate basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.combos import sorted_pairs
from quarry.functions.tokens import BLANK_TAB_TOKEN, token_set, tokens
from quarry.operators import itemsets as its
from quarry.operators.sketches import lossy_counts
from quarry.session import checkpoint_frame, fresh_dir, stored_frame
from quarry.sources.files import write_lines
from quarry.sources.tables import browse_sessions

MIN_COUNT = 100
RELATED_ITEMS = 10
APPROX_EPSILON = 0.0005


def baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per session line: ``basket``, its distinct tokens in code-point order."""
    return browse_sessions(spark, data_dir).select(token_set("items").alias("basket"))


def parse_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item codes of each session line in line order, repeats and case kept."""
    return browse_sessions(spark, data_dir).select("session_id", tokens("items").alias("items"))


def frequent_items(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Items held by at least 100 baskets, with their basket counts."""
    return its.frequent_items(baskets(spark, data_dir), min_count)


def frequent_pairs(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Item pairs held together by at least 100 baskets."""
    return its.frequent_pairs(baskets(spark, data_dir), min_count)


def frequent_triples(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Item triples held together by at least 100 baskets."""
    return its.frequent_triples(baskets(spark, data_dir), min_count)


def _levels(spark: SparkSession, data_dir: str, min_count: int):
    """Baskets, and the frequent items and pairs stored once: both are small next to
    the baskets, and every rule query reuses them several times."""
    b = baskets(spark, data_dir)
    items = stored_frame(its.frequent_items(b, min_count), "frequent_items")
    return b, items, stored_frame(its.frequent_pairs(b, min_count, items), "frequent_pairs")


def pair_rules(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Rules x -> y from every frequent pair, ranked by confidence."""
    _, items, pairs = _levels(spark, data_dir, min_count)
    return its.pair_rules(items, pairs)


def triple_rules(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Rules {x, y} -> z from every frequent triple, ranked by confidence."""
    b, _, pairs = _levels(spark, data_dir, min_count)
    return its.triple_rules(pairs, stored_frame(its.frequent_triples(b, min_count, pairs), "frequent_triples"))


def association_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      min_count: int = MIN_COUNT) -> DataFrame:
    """All pair and triple rules in one table, also written as two ranked text files.

    Pair rules are written as ``A [B] confidence`` and triple rules as ``A B [C] confidence``,
    one line per rule in rank order, under ``out_dir`` (a fresh folder by default).
    """
    b, items, pairs = _levels(spark, data_dir, min_count)
    two = checkpoint_frame(its.pair_rules(items, pairs))
    triples = stored_frame(its.frequent_triples(b, min_count, pairs), "frequent_triples")
    three = checkpoint_frame(its.triple_rules(pairs, triples))
    out = out_dir or fresh_dir(spark, "association_rules")
    conf = F.col("confidence").cast("string")
    write_lines(two, F.concat_ws(" ", "antecedent", F.concat(F.lit("["), "consequent", F.lit("]")), conf),
                f"{out}/pair_rules", [F.col("rank")])
    write_lines(three, F.concat_ws(" ", "antecedent_1", "antecedent_2",
                                   F.concat(F.lit("["), "consequent", F.lit("]")), conf),
                f"{out}/triple_rules", [F.col("rank")])
    pair_rows = two.select(F.lit(2).alias("size"), F.array("antecedent").alias("antecedent"),
                           "consequent", "confidence", "rank")
    triple_rows = three.select(F.lit(3).alias("size"), F.array("antecedent_1", "antecedent_2").alias("antecedent"),
                               "consequent", "confidence", "rank")
    return pair_rows.unionByName(triple_rows)


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(session_id, basket): the distinct tokens of all lines of each session, in code-point order.

    Tokens are made distinct before they are gathered, so a session with very many lines is merged
    across tasks and ends as no more than the items there are.
    """
    lines = browse_sessions(spark, data_dir).select("session_id", token_set("items").alias("basket"))
    items = lines.select("session_id", F.explode_outer("basket").alias("item")).distinct()
    return items.groupBy("session_id").agg(F.sort_array(F.collect_list("item")).alias("basket"))


def recommend_items_for_sessions(spark: SparkSession, data_dir: str, n: int = RELATED_ITEMS,
                                 min_count: int = MIN_COUNT) -> DataFrame:
    """For every session, the ten items it lacks that its own items most strongly suggest by the mined rules."""
    b, items, pairs = _levels(spark, data_dir, min_count)
    triples = stored_frame(its.frequent_triples(b, min_count, pairs), "frequent_triples")
    index = stored_frame(its.rule_index(items, pairs, triples), "rule_index")
    return its.apply_rules(sessions(spark, data_dir), index, n)


def frequent_itemsets_any_size(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Every itemset held by at least 100 baskets, of any size."""
    return its.frequent_itemsets(baskets(spark, data_dir), min_count)


def item_copurchase_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, the ten items found in the most sessions with it (ties by code).

    Session tokens here are split on blanks and tabs only.
    """
    sets = browse_sessions(spark, data_dir).select(token_set("items", BLANK_TAB_TOKEN).alias("basket"))
    together = (sorted_pairs(sets, "basket", a="item_a", b="item_b")
                .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("together")))
    return its.top_partners(together, RELATED_ITEMS, item="item", partner="related", score="together")


def approx_frequent_items(spark: SparkSession, data_dir: str, epsilon: float = APPROX_EPSILON) -> DataFrame:
    """Items in at least 100 baskets, estimated in one pass with lossy counting.

    Estimates undercount by at most epsilon times the number of baskets; keeping those that
    reach 100 returns every item held by 100 + epsilon N baskets and none below 100 - epsilon N.
    """
    estimates = lossy_counts(baskets(spark, data_dir), "basket", epsilon)
    return (estimates.filter(F.col("estimate") >= MIN_COUNT)
            .select(F.col("item"), F.col("estimate").alias("freq")))


# DuckDB statements of the same results. Baskets are numbered, split into distinct tokens, and
# itemsets are counted by self-joins on the basket number.

_TOKEN_RE = r"[^ \t\n\v\f\r]+"

BASKET_ITEMS_SQL = f"""
SELECT DISTINCT rid, item FROM (
  SELECT rid, unnest(regexp_extract_all(items, '{_TOKEN_RE}')) AS item
  FROM (SELECT row_number() OVER () AS rid, items FROM browse_sessions))
"""

ITEM_SESSION_COUNTS_SQL = f"""
SELECT item, count(*) AS sessions FROM ({BASKET_ITEMS_SQL}) GROUP BY item
"""

PARSE_BASKETS_SQL = f"""
SELECT session_id, regexp_extract_all(items, '{_TOKEN_RE}') AS items FROM browse_sessions
"""

FREQUENT_ITEMS_SQL = f"""
SELECT item, count(*) AS freq FROM ({BASKET_ITEMS_SQL}) GROUP BY item HAVING count(*) >= {MIN_COUNT}
"""

FREQUENT_PAIRS_SQL = f"""
WITH t AS ({BASKET_ITEMS_SQL})
SELECT p.item AS item_a, q.item AS item_b, count(*) AS freq
FROM t p JOIN t q ON p.rid = q.rid AND p.item < q.item
GROUP BY 1, 2 HAVING count(*) >= {MIN_COUNT}
"""

FREQUENT_TRIPLES_SQL = f"""
WITH t AS ({BASKET_ITEMS_SQL}),
f AS (SELECT item FROM t GROUP BY item HAVING count(*) >= {MIN_COUNT}),
u AS (SELECT t.* FROM t JOIN f USING (item))
SELECT p.item AS item_a, q.item AS item_b, r.item AS item_c, count(*) AS freq
FROM u p JOIN u q ON p.rid = q.rid AND p.item < q.item
         JOIN u r ON q.rid = r.rid AND q.item < r.item
GROUP BY 1, 2, 3 HAVING count(*) >= {MIN_COUNT}
"""

PAIR_RULES_SQL = f"""
WITH i AS ({FREQUENT_ITEMS_SQL}), p AS ({FREQUENT_PAIRS_SQL}),
r AS (SELECT item_a AS antecedent, item_b AS consequent, freq FROM p
      UNION ALL SELECT item_b, item_a, freq FROM p)
SELECT antecedent, consequent, confidence,
       CAST(row_number() OVER (ORDER BY confidence DESC, antecedent, consequent) AS INTEGER) AS rank
FROM (SELECT antecedent, consequent, r.freq / i.freq AS confidence FROM r JOIN i ON i.item = r.antecedent)
"""

TRIPLE_RULES_SQL = f"""
WITH p AS ({FREQUENT_PAIRS_SQL}), t AS ({FREQUENT_TRIPLES_SQL}),
r AS (SELECT item_a AS x, item_b AS y, item_c AS z, freq, item_a, item_b, item_c FROM t
      UNION ALL SELECT item_a, item_c, item_b, freq, item_a, item_b, item_c FROM t
      UNION ALL SELECT item_b, item_c, item_a, freq, item_a, item_b, item_c FROM t)
SELECT x AS antecedent_1, y AS antecedent_2, z AS consequent, confidence,
       CAST(row_number() OVER (ORDER BY confidence DESC, item_a, item_b, item_c, x, y) AS INTEGER) AS rank
FROM (SELECT r.*, r.freq / p.freq AS confidence FROM r JOIN p ON p.item_a = r.x AND p.item_b = r.y)
"""

ASSOCIATION_RULES_SQL = f"""
SELECT CAST(2 AS INTEGER) AS size, [antecedent] AS antecedent, consequent, confidence, rank
FROM ({PAIR_RULES_SQL})
UNION ALL
SELECT CAST(3 AS INTEGER), [antecedent_1, antecedent_2], consequent, confidence, rank
FROM ({TRIPLE_RULES_SQL})
"""

ITEM_COPURCHASE_RECOMMENDATIONS_SQL = r"""
WITH t AS (
  SELECT DISTINCT rid, item FROM (
    SELECT rid, unnest(regexp_extract_all(items, '[^ \t]+')) AS item
    FROM (SELECT row_number() OVER () AS rid, items FROM browse_sessions))),
c AS (SELECT p.item AS item, q.item AS related, count(*) AS together
      FROM t p JOIN t q ON p.rid = q.rid AND p.item <> q.item GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY item ORDER BY together DESC, related) AS rn FROM c)
SELECT item, list(related ORDER BY rn) AS related FROM r WHERE rn <= 10 GROUP BY item
"""

RECOMMEND_ITEMS_FOR_SESSIONS_SQL = f"""
WITH rules AS MATERIALIZED (SELECT antecedent, consequent, confidence FROM ({ASSOCIATION_RULES_SQL})),
held AS (SELECT DISTINCT session_id, unnest(regexp_extract_all(items, '{_TOKEN_RE}')) AS item FROM browse_sessions),
one AS (SELECT h.session_id, r.consequent, r.confidence FROM rules r JOIN held h ON h.item = r.antecedent[1]
        WHERE len(r.antecedent) = 1),
two AS (SELECT h.session_id, r.consequent, r.confidence FROM rules r JOIN held h ON h.item = r.antecedent[1]
        JOIN held g ON g.session_id = h.session_id AND g.item = r.antecedent[2] WHERE len(r.antecedent) = 2),
scored AS (SELECT session_id, consequent AS item, max(confidence) AS score
           FROM (FROM one UNION ALL FROM two) GROUP BY 1, 2),
open AS (SELECT * FROM scored ANTI JOIN held USING (session_id, item)),
best AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY score DESC, item) AS rn FROM open)
SELECT s.session_id, coalesce(list(item ORDER BY rn) FILTER (WHERE item IS NOT NULL), []) AS recommendations
FROM (SELECT DISTINCT session_id FROM browse_sessions) s
LEFT JOIN (SELECT * FROM best WHERE rn <= {RELATED_ITEMS}) USING (session_id) GROUP BY s.session_id
"""
