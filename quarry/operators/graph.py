"""Friend graph: parsing adjacency lists, friendships, mutual-friend counts, recommendations.

An adjacency line is ``user<TAB>id,id,...``; the input table holds the user and the raw list
text. Pieces are trimmed, empty pieces ignored, repeats and the user's own id dropped, and all
lines of one user merged. A line with a piece that is not an integer is set aside.

mutual(a, b) counts the users whose list holds both a and b. Two users are friends when either
lists the other. A candidate for a is any b with mutual(a, b) >= 1 who is not a friend.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.combos import DEFAULT_BLOCK, group_sizes, grouped_partners, spread_partitions, sub_lists
from quarry.session import checkpoint_frame, ship_package, split_frame, stored_frame

_FINER = 4  # times the session's shuffle partitions: pairs take far more room once they are counted than in the shuffle
_PAIRS_TOGETHER = 4_000_000  # at most about so many pairs are counted in one task, whatever the size of the table
_INTEGER = r"^[+-]?[0-9]+$"


def _pieces(friends: Column) -> Column:
    trimmed = F.transform(F.split(F.coalesce(friends, F.lit("")), ","), lambda p: F.trim(p))
    return F.filter(trimmed, lambda p: p != "")


def parse_lines(raw: DataFrame, user: str = "user_id", friends: str = "friends") -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (accepted rows, quarantined rows).

    Accepted rows are (user_id, ids) with every piece cast to BIGINT; quarantined rows keep
    the raw text with a ``reason``.
    """
    pieces = raw.select(F.col(user).alias("user_id"), F.col(friends).alias("raw"),
                        _pieces(F.col(friends)).alias("_p"))
    ids = F.transform("_p", lambda p: F.when(p.rlike(_INTEGER), p.try_cast("bigint")))
    checked = pieces.select("user_id", "raw", ids.alias("ids"))
    bad = F.exists("ids", lambda x: x.isNull())
    accepted = checked.filter(~bad).select("user_id", "ids")
    quarantined = checked.filter(bad).select("user_id", "raw", F.lit("non-integer friend id").alias("reason"))
    return accepted, quarantined


def user_ids(accepted: DataFrame) -> DataFrame:
    """Every user with at least one accepted line."""
    return accepted.select("user_id").distinct()


def links(accepted: DataFrame) -> DataFrame:
    """Distinct (user_id, friend) pairs over all of a user's lines, own id removed.

    ``distinct`` is a partial aggregate spread by (user, friend), so a user with very many
    lines is merged across tasks rather than gathered in one.
    """
    return (accepted.select("user_id", F.explode("ids").alias("friend"))
            .filter(F.col("friend") != F.col("user_id")).distinct())


def short_lists(accepted: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """The ``sub_lists`` of the ``links``, checkpointed, with most lists shuffled whole instead of friend by friend.

    Users with at most ``block`` ids in all their lines have these lines gathered. The others, who may have any
    number of lines and friends, are cut link by link, so no user fills a task.
    """
    lines = stored_frame(accepted.filter(F.col("user_id").isNotNull() & (F.size("ids") > 0)), "lines")
    long = stored_frame(lines.groupBy("user_id").agg(F.sum(F.size("ids")).alias("n")).filter(F.col("n") > block).select("user_id"),
                        "long_lists")
    cut = sub_lists(stored_frame(links(lines.join(long, "user_id", "left_semi")), "links"), "user_id", "friend", block)
    friends = F.filter(F.flatten(F.collect_list("ids")), lambda x: x != F.col("user_id"))
    whole = (lines.join(long, "user_id", "left_anti").repartition(spread_partitions(lines), "user_id").groupBy("user_id")
             .agg(F.array_sort(F.array_distinct(friends)).alias("_xs")))
    return checkpoint_frame(whole.select("user_id", F.lit(1).alias("_parts"), F.lit(0).alias("_sub"), "_xs").unionByName(cut))


def merge_lists(accepted: DataFrame) -> DataFrame:
    """One row per user: the distinct friend ids in ascending order (the parsed-list output).

    Only this report builds whole lists; the graph jobs below work from ``links``.
    """
    lists = links(accepted).groupBy("user_id").agg(F.sort_array(F.collect_list("friend")).alias("friends"))
    return (user_ids(accepted).join(lists, "user_id", "left")
            .select("user_id", F.coalesce("friends", F.array().cast("array<bigint>")).alias("friends")))


def friend_edges(link_rows: DataFrame) -> DataFrame:
    """Undirected friendships (a < b); one-sided listing is enough."""
    return _ordered(link_rows).distinct()


def _ordered(link_rows: DataFrame) -> DataFrame:
    """The two ids of each link as a < b; a friendship that both sides list comes twice."""
    return link_rows.select(F.least("user_id", "friend").alias("a"), F.greatest("user_id", "friend").alias("b"))


def list_sizes(link_rows: DataFrame) -> DataFrame:
    """(user_id, n): how many friends each user lists, stored since it is needed before and while pairs are formed."""
    return stored_frame(group_sizes(link_rows, "user_id"), "list_sizes")


def pair_tasks(link_rows: DataFrame, sizes: DataFrame | None = None) -> int:
    """Over how many tasks the pairs within all lists are to be counted, so that no task has to spill them.
    ``sizes`` are those of the lists, if known."""
    sizes = group_sizes(link_rows, "user_id") if sizes is None else sizes
    pairs = sizes.agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0] or 0
    return max(_FINER * spread_partitions(link_rows), -(-pairs // _PAIRS_TOGETHER))


def mutual_counts(link_rows: DataFrame, block: int = DEFAULT_BLOCK, tasks: int | None = None,
                  sizes: DataFrame | None = None, subs: DataFrame | None = None) -> DataFrame:
    """(a, b, n) for every pair with a < b listed together by n >= 1 users; ``link_rows``
    must be distinct (user_id, friend) rows as ``links`` gives, and ``sizes`` those of ``list_sizes`` and
    ``subs`` those of ``short_lists``, if given.

    Each user's list contributes every pair within it. They are generated from the links in sub-list
    blocks spread over many tasks, and shuffled by ``a`` before its partners are unfolded into
    pairs, so that most of a pair's room is its second id, in no more bytes
    than the ids of the list need.
    """
    partners = grouped_partners(link_rows, "user_id", "friend", block, distinct_rows=True, sizes=sizes, subs=subs)
    ship_package(link_rows.sparkSession)
    low, high = F.col("rest")[0], F.element_at("rest", -1)
    width = F.when(low < 0, 8).when(high < 2**16, 2).when(high < 2**24, 3).when(high < 2**32, 4).when(high < 2**40, 5).otherwise(8)
    packed = partners.select("a", "rest", width.alias("width")).select("a", "width", F.arrow_udf(pack_ids, "binary")("rest", "width").alias("ids"))
    each = by_first(packed, tasks).select("a", "width", "ids", F.explode(F.expr("sequence(1, length(ids), width)")).alias("at"))
    return each.select("a", F.expr("CAST(conv(hex(substring(ids, at, width)), 16, -10) AS BIGINT)").alias("b")).groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"))


def pack_ids(lists: pa.Array, width: pa.Array) -> pa.Array:
    """Each list of 64-bit ids as one binary value with the lowest ``width`` bytes of every id, highest first."""
    sizes, width = lists.value_lengths().to_numpy(), width.to_numpy()
    ids = lists.flatten().to_numpy().astype(">i8").view(np.uint8).reshape(-1, 8)
    used = np.arange(8) >= 8 - np.repeat(width, sizes)[:, None]
    ends = np.concatenate([[0], np.cumsum(sizes * width)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(ids[used])])


def by_first(pairs: DataFrame, tasks: int | None = None) -> DataFrame:
    """``pairs`` dealt by ``a``, always to the same tasks, so that all that is known of a pair meets without another shuffle."""
    return pairs.repartition(tasks or _FINER * spread_partitions(pairs), "a")


def candidates(mutual: DataFrame, edges: DataFrame, tasks: int | None = None) -> DataFrame:
    """Scored non-friend candidates in both directions: (user_id, candidate_id, mutual).

    Both directions come from one pass (``inline`` of a two-element array) rather than a
    union, which would compute the mutual counts twice. Friendships are added as pairs with a count
    of 0 instead of joined, because a join would shuffle every counted pair again; they may repeat.
    ``tasks`` must be the same as for the counts.
    """
    friends = by_first(edges.select("a", "b"), tasks).select("a", "b", F.lit(0).cast("long").alias("n"))
    kept = (mutual.select("a", "b", "n").union(friends).groupBy("a", "b")
            .agg(F.min("n").alias("least"), F.max("n").alias("n")).filter("least > 0"))
    both = F.array(F.struct(F.col("a").alias("user_id"), F.col("b").alias("candidate_id"), F.col("n").alias("mutual")),
                   F.struct(F.col("b").alias("user_id"), F.col("a").alias("candidate_id"), F.col("n").alias("mutual")))
    return kept.select(F.inline(both))


def scored_candidates(link_rows: DataFrame, friends: DataFrame | None = None, subs: DataFrame | None = None) -> DataFrame:
    """The candidates from the lists in ``link_rows``, which is read several times; friendships are those of the
    links ``friends``, if given, and ``subs`` the ``short_lists`` of the links."""
    sizes = list_sizes(link_rows) if subs is None else subs.groupBy("user_id").agg(F.sum(F.size("_xs")).alias("n"))
    tasks = pair_tasks(link_rows, sizes)
    return candidates(mutual_counts(link_rows, tasks=tasks, sizes=sizes, subs=subs), _ordered(link_rows if friends is None else friends), tasks)


def top_candidates(scored: DataFrame, n: int) -> DataFrame:
    """(user_id, recommendations): up to n ids by mutual descending, then id ascending.

    The ``row_number() <= n`` filter becomes a WindowGroupLimit on both sides of the shuffle,
    so a user with a huge candidate set ships at most n rows per map task.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("mutual").desc(), F.col("candidate_id").asc())
    best = scored.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
    return best.groupBy("user_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_r", "candidate_id"))),
                    lambda s: s["candidate_id"]).alias("recommendations"))


def top_candidates_scored(scored: DataFrame, n: int) -> DataFrame:
    """(user_id, recommendations) with each entry a struct(candidate_id, mutual), ranked as
    ``top_candidates`` ranks them."""
    w = Window.partitionBy("user_id").orderBy(F.col("mutual").desc(), F.col("candidate_id").asc())
    best = scored.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
    entries = F.sort_array(F.collect_list(F.struct("_r", "candidate_id", "mutual")))
    return best.groupBy("user_id").agg(
        F.transform(entries, lambda e: F.struct(e["candidate_id"].alias("candidate_id"),
                                                e["mutual"].alias("mutual"))).alias("recommendations"))


def best_candidates(link_rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` best candidates of every user who has one, as ``top_candidates_scored`` gives them.
    ``link_rows`` is read several times.

    Most pairs share a single friend, and few of these are ever recommended. So candidates who share two or
    more are ranked first. Only users who have less than ``n`` of them are then ranked among all their
    candidates, from the lists that hold them. These and their own lists tell all their friendships.
    """
    close = stored_frame(top_candidates_scored(scored_candidates(link_rows).filter("mutual > 1"), n), "close_candidates")
    full = close.filter(F.size("recommendations") >= n)
    short = stored_frame(link_rows.select(F.col("friend").alias("user_id")).distinct()
                         .join(full, "user_id", "left_anti"), "short_of_candidates")
    holders = link_rows.join(short.toDF("friend"), "friend", "left_semi").select("user_id", F.lit(True).alias("holds"))
    owners = stored_frame(holders.union(short.select("user_id", F.lit(False))).groupBy("user_id").agg(F.max("holds").alias("holds")), "owners")
    around = stored_frame(link_rows.join(owners, "user_id"), "links")
    others = top_candidates_scored(scored_candidates(around.filter("holds"), around).join(short, "user_id", "left_semi"), n)
    return full.unionByName(others)


def complete_users(recommendations: DataFrame, users: DataFrame) -> DataFrame:
    """Every user with a line (an empty list when there is no candidate), plus users seen only
    inside lists who have a candidate: a full outer join on the user."""
    return (users.select("user_id").join(recommendations, "user_id", "full_outer")
            .select("user_id", F.coalesce("recommendations", F.array().cast("array<bigint>")).alias("recommendations")))


def recommend(accepted: DataFrame, n: int = 10) -> DataFrame:
    """Top-n friend recommendations for every user, from accepted lines."""
    best = best_candidates(stored_frame(links(accepted), "links"), n)
    return complete_users(best.select("user_id", F.col("recommendations.candidate_id").alias("recommendations")), user_ids(accepted))


def recommend_for(accepted: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """Top-n recommendations for the users in ``users`` (column ``user_id``) only.

    Only lists that hold a chosen user are expanded, and only into pairs that involve that
    user, so the work follows the chosen users' neighbourhoods instead of the whole graph.
    """
    chosen = stored_frame(users.select(F.col("user_id").alias("chosen")).distinct(), "chosen_users")
    all_links = links(accepted)
    owners = (all_links.join(chosen, all_links["friend"] == chosen["chosen"], "left_semi").select("user_id")
              .union(chosen.select("chosen")).distinct())
    link_rows = checkpoint_frame(all_links.join(owners, "user_id", "left_semi"))
    holders = link_rows.join(chosen, link_rows["friend"] == chosen["chosen"]).select(
        F.col("user_id").alias("owner"), "chosen")
    partners = (holders.join(link_rows.select(F.col("user_id").alias("owner"), F.col("friend").alias("candidate_id")),
                             "owner")
                .filter(F.col("candidate_id") != F.col("chosen")))
    mutual = partners.groupBy(F.col("chosen").alias("user_id"), "candidate_id").agg(
        F.count(F.lit(1)).alias("mutual"))
    own = link_rows.join(chosen, link_rows["user_id"] == chosen["chosen"]).select(
        F.col("user_id"), F.col("friend").alias("candidate_id"))
    listed_by = holders.select(F.col("chosen").alias("user_id"), F.col("owner").alias("candidate_id"))
    scored = mutual.join(own.unionByName(listed_by), ["user_id", "candidate_id"], "left_anti")
    recs = top_candidates(scored, n)
    listed = user_ids(accepted).join(chosen, F.col("user_id") == chosen["chosen"], "left_semi")
    return complete_users(recs, listed)


def recommendation_quality(link_rows: DataFrame, n: int, hidden: int) -> DataFrame:
    """(n, recommended, hits, precision, recall) for the first 1 to ``n`` recommendations of all users,
    made without the friendships whose ids add up to a multiple of ``hidden``.

    A recommendation is a hit if it is a hidden friendship; each can be found from both sides.
    """
    taken = (F.col("user_id") % hidden + F.col("friend") % hidden) % hidden == 0
    split = split_frame(link_rows.withColumn("taken", taken), "links", "taken")
    shown = split.filter("NOT taken").select("user_id", "friend")
    missing = stored_frame(friend_edges(split.filter("taken")), "hidden")
    made = best_candidates(shown, n).select("user_id", F.posexplode("recommendations.candidate_id").alias("place", "candidate_id"))
    made = made.select("place", F.least("user_id", "candidate_id").alias("a"), F.greatest("user_id", "candidate_id").alias("b"))
    by_place = made.join(missing.withColumn("hit", F.lit(1)), ["a", "b"], "left").groupBy("place").agg(
        F.count(F.lit(1)).alias("recommended"), F.count("hit").alias("hits"))
    first = (by_place.select(F.explode(F.sequence(F.col("place") + 1, F.lit(n))).alias("n"), "recommended", "hits")
             .unionByName(link_rows.sparkSession.range(1, n + 1).select(F.col("id").cast("int").alias("n"), F.lit(0).alias("recommended"),
                                                                        F.lit(0).alias("hits")))
             .groupBy("n").agg(F.sum("recommended").alias("recommended"), F.sum("hits").alias("hits")))
    return first.select("n", "recommended", "hits", F.try_divide("hits", "recommended").alias("precision"),
                        F.try_divide("hits", F.lit(2 * missing.count())).alias("recall"))


def recommendation_lines(recs: DataFrame) -> DataFrame:
    """(user_id, line): the decimal id, a tab, and the ids joined by commas."""
    ids = F.array_join(F.transform("recommendations", lambda x: x.cast("string")), ",")
    return recs.select("user_id", F.concat(F.col("user_id").cast("string"), F.lit("\t"), ids).alias("line"))
