"""Frequent itemsets and association rules over baskets (Agrawal and Srikant's Apriori).

A basket is the set of its tokens. The count of an itemset is the number of baskets that hold
all of its items, and an itemset is frequent when its count reaches ``min_count``. Baskets are
pruned to frequent items before pairs are generated and counted by a DataFrame aggregate. Larger
itemsets are far too many to be listed basket by basket. They are found where their rarest item is
dealt to, in what the baskets with that item hold besides it.

A finished level is stored before the next one starts: only frequent itemsets survive, the next
level reads them several times, and Spark broadcasts them or not by the size of their files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.bits import bit_rows
from quarry.functions.combos import sorted_pairs, spread_partitions
from quarry.operators.ranking import global_rank
from quarry.session import checkpoint_frame, ship_package, stored_frame


def item_counts(baskets: DataFrame, col: str = "basket") -> DataFrame:
    """Number of baskets holding each item: (item, freq)."""
    return baskets.select(F.explode(col).alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("freq"))


def frequent_items(baskets: DataFrame, min_count: int, col: str = "basket") -> DataFrame:
    return item_counts(baskets, col).filter(F.col("freq") >= min_count)


def prune_baskets(baskets: DataFrame, keep_items: DataFrame, col: str = "basket") -> DataFrame:
    """Drop the items of each basket that are not in ``keep_items`` (column ``item``).

    Baskets are tagged, exploded, semi-joined to the kept items and regrouped, so the kept
    set never travels to the driver. Regrouping restores at most one input row per basket.
    The pruned baskets are checkpointed: the next level reads them more than once, and the
    checkpoint fixes the basket tags so a recomputation cannot regroup differently.
    """
    tagged = (baskets.select(F.monotonically_increasing_id().alias("_basket"), col)
              .select("_basket", F.explode(col).alias("item")))
    kept = tagged.join(keep_items.select("item"), "item", "left_semi")
    return checkpoint_frame(kept.groupBy("_basket").agg(F.sort_array(F.collect_list("item")).alias(col))
                            .filter(F.size(col) >= 2))


def frequent_pairs(baskets: DataFrame, min_count: int, items: DataFrame | None = None,
                   col: str = "basket") -> DataFrame:
    """Frequent pairs (item_a < item_b, freq), counted only over frequent items."""
    if items is None:
        items = stored_frame(frequent_items(baskets, min_count, col), "frequent_items")
    pruned = prune_baskets(baskets, items, col)
    pairs = sorted_pairs(pruned, col, keep=[], a="item_a", b="item_b")
    return (pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("freq"))
            .filter(F.col("freq") >= min_count))


def grown_itemsets(head: tuple[int, ...], items: np.ndarray, held: np.ndarray, counts: np.ndarray, copies: np.ndarray,
                   min_count: int, largest: int | None) -> Iterator[tuple[tuple[int, ...], np.ndarray, np.ndarray]]:
    """Frequent itemsets that start with ``head``, as (all items but the last, last items, counts).

    ``held`` has a row of bits for each of ``items``: the baskets that hold it and ``head``. The baskets
    in one word of a row all count ``copies`` times.
    """
    yield head, items, counts
    if largest is not None and len(head) + 1 >= largest:
        return
    for i in range(len(items) - 1):
        both = held[i + 1:] & held[i]
        found = np.bitwise_count(both) @ copies
        keep = found >= min_count
        if keep.any():
            yield from grown_itemsets((*head, int(items[i])), items[i + 1:][keep], both[keep], found[keep], copies, min_count, largest)


def itemsets_of_first(group: pa.Table, min_count: int, least: int, largest: int | None) -> pa.Table:
    """(codes, freq): the frequent itemsets of two or more items whose first item is that of ``group``.

    ``group`` has one row for each different ``rest`` of a basket after that item, with its ``copies``.
    """
    rest, copies = group["rest"].combine_chunks(), group["copies"].to_numpy()
    basket = np.repeat(np.arange(len(rest)), rest.value_lengths().to_numpy())
    items, row = np.unique(rest.flatten().to_numpy(), return_inverse=True)
    counts = np.bincount(row, weights=copies[basket]).astype(np.int64)
    keep = counts >= min_count
    basket, row = basket[keep[row]], (np.cumsum(keep) - 1)[row[keep[row]]]
    blocks, weights = [], []
    for power in range(int(copies.max()).bit_length()):  # a basket found 5 times stands among those that count 4 and 1
        chosen = (copies >> power) & 1 == 1
        column, mine = np.cumsum(chosen) - 1, chosen[basket]
        blocks.append(bit_rows(row[mine], column[basket[mine]], int(keep.sum()), int(chosen.sum())))
        weights.append(np.full(blocks[-1].shape[1], 1 << power, np.int64))
    codes, sizes, freqs = [np.empty(0, np.int32)], [np.zeros(1, np.int32)], [np.empty(0, np.int64)]
    if keep.any():
        for head, last, found in grown_itemsets((group["first"][0].as_py(),), items[keep], np.hstack(blocks), counts[keep],
                                                np.concatenate(weights), min_count, largest):
            if len(head) + 1 >= least:
                codes.append(np.column_stack([np.tile(np.array(head, np.int32), (len(last), 1)), last]).ravel())
                sizes.append(np.full(len(last), len(head) + 1, np.int32))
                freqs.append(found)
    ends = np.cumsum(np.concatenate(sizes), dtype=np.int32)
    return pa.table({"codes": pa.ListArray.from_arrays(ends, np.concatenate(codes).astype(np.int32)), "freq": np.concatenate(freqs)})


def larger_itemsets(baskets: DataFrame, items: DataFrame, min_count: int, least: int = 2, largest: int | None = None,
                    col: str = "basket") -> DataFrame:
    """Frequent itemsets (items sorted, freq) of ``least`` (two or more) to ``largest`` of ``items`` (item, freq).

    Items are numbered from the rarest on. Each basket goes to each of its items with the more frequent
    ones it holds, so a frequent item gets many baskets but few different rests, which are counted
    before they are dealt out.
    """
    ship_package(baskets.sparkSession)
    min_count = max(min_count, 1)
    coded = stored_frame(global_rank(items.select("item", "freq"), [F.col("freq"), F.col("item")], "code").select("item", "code"), "codes")
    tagged = (baskets.select(F.monotonically_increasing_id().alias("_basket"), col)
              .select("_basket", F.explode(col).alias("item")))
    lists = tagged.join(coded, "item").groupBy("_basket").agg(F.sort_array(F.collect_list("code")).alias("_xs"))
    rests = (lists.select("_xs", F.posexplode("_xs").alias("_i", "first"))
             .select("first", F.slice("_xs", F.col("_i") + 2, F.size("_xs")).alias("rest")).filter(F.size("rest") > 0)
             .groupBy("first", "rest").agg(F.count(F.lit(1)).alias("copies")))

    def find(group: pa.Table) -> pa.Table:
        return itemsets_of_first(group, min_count, least, largest)

    found = (rests.repartition(4 * spread_partitions(rests), "first").groupBy("first")
             .applyInArrow(find, "codes array<int>, freq bigint"))
    return (found.select("codes", "freq", F.explode("codes").alias("code")).join(coded, "code").groupBy("codes", "freq")
            .agg(F.sort_array(F.collect_list("item")).alias("items")).select("items", "freq"))


def frequent_triples(baskets: DataFrame, min_count: int, pairs: DataFrame | None = None,
                     col: str = "basket") -> DataFrame:
    """Frequent triples (item_a < item_b < item_c, freq), sought among items that occur in a frequent pair."""
    if pairs is None:
        pairs = stored_frame(frequent_pairs(baskets, min_count, col=col), "frequent_pairs")
    pair_items = (pairs.select(F.col("item_a").alias("item"), "freq").union(pairs.select("item_b", "freq"))
                  .groupBy("item").agg(F.sum("freq").alias("freq")))
    found = larger_itemsets(baskets, pair_items, min_count, 3, 3, col)
    return found.select(*[F.col("items")[i].alias(name) for i, name in enumerate(("item_a", "item_b", "item_c"))], "freq")


def pair_confidences(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Both rules x -> y of every frequent pair with confidence count(x, y) / count(x)."""
    both = (pairs.select(F.col("item_a").alias("antecedent"), F.col("item_b").alias("consequent"), "freq")
            .union(pairs.select(F.col("item_b").alias("antecedent"), F.col("item_a").alias("consequent"), "freq")))
    support = items.select(F.col("item").alias("antecedent"), F.col("freq").alias("_base"))
    return both.join(support, "antecedent").select(
        "antecedent", "consequent", (F.col("freq") / F.col("_base")).alias("confidence"))


def pair_rules(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """The rules of :func:`pair_confidences`, ranked by confidence descending, antecedent, consequent."""
    order = [F.col("confidence").desc(), F.col("antecedent").asc(), F.col("consequent").asc()]
    return global_rank(pair_confidences(items, pairs), order)


def triple_confidences(pairs: DataFrame, triples: DataFrame) -> DataFrame:
    """Rules {x, y} -> z from every frequent triple, confidence count(x, y, z) / count(x, y), with
    the triple's items in order."""
    t = triples
    rules = (t.select(F.col("item_a").alias("antecedent_1"), F.col("item_b").alias("antecedent_2"),
                      F.col("item_c").alias("consequent"), "freq", "item_a", "item_b", "item_c")
             .union(t.select("item_a", "item_c", "item_b", "freq", "item_a", "item_b", "item_c"))
             .union(t.select("item_b", "item_c", "item_a", "freq", "item_a", "item_b", "item_c")))
    support = pairs.select(F.col("item_a").alias("antecedent_1"), F.col("item_b").alias("antecedent_2"),
                           F.col("freq").alias("_base"))
    return rules.join(support, ["antecedent_1", "antecedent_2"]).select(
        "antecedent_1", "antecedent_2", "consequent", (F.col("freq") / F.col("_base")).alias("confidence"),
        "item_a", "item_b", "item_c")


def triple_rules(pairs: DataFrame, triples: DataFrame) -> DataFrame:
    """The rules of :func:`triple_confidences`, ranked by confidence descending, then the triple's items
    (shared by its three rules), then the antecedent."""
    order = [F.col("confidence").desc(), F.col("item_a"), F.col("item_b"), F.col("item_c"),
             F.col("antecedent_1"), F.col("antecedent_2")]
    ranked = global_rank(triple_confidences(pairs, triples), order)
    return ranked.select("antecedent_1", "antecedent_2", "consequent", "confidence", "rank")


def frequent_itemsets(baskets: DataFrame, min_count: int, col: str = "basket") -> DataFrame:
    """Frequent itemsets of every size: (items sorted, size, freq)."""
    items = stored_frame(frequent_items(baskets, min_count, col), "frequent_items")
    found = items.select(F.array("item").alias("items"), "freq").union(larger_itemsets(baskets, items, min_count, col=col))
    return found.select("items", F.size("items").cast("int").alias("size"), "freq")


def top_partners(pairs: DataFrame, n: int, item: str = "item", partner: str = "related",
                 score: str = "together") -> DataFrame:
    """For each item, up to n partners by score descending, then partner ascending, as an array.

    ``pairs`` holds one row per unordered pair (item_a, item_b, score); both directions are
    ranked, produced in one pass so the pair counts are computed once. ``row_number() <= n`` lets Spark cut each item's candidates to n before and after
    the shuffle (WindowGroupLimit), so a popular item never ships all of its partners.
    """
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("item_a").alias(item), F.col("item_b").alias(partner), F.col(score).alias(score)),
        F.struct(F.col("item_b").alias(item), F.col("item_a").alias(partner), F.col(score).alias(score)))))
    w = Window.partitionBy(item).orderBy(F.col(score).desc(), F.col(partner).asc())
    best = both.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
    return best.groupBy(item).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_r", partner))), lambda s: s[partner]).alias(partner))


def rule_index(items: DataFrame, pairs: DataFrame, triples: DataFrame) -> DataFrame:
    """All pair and triple rules as (key, other, consequent, confidence).

    ``key`` is the antecedent's rarer item, so a rule is only looked at in the few baskets that hold it;
    ``other`` is the second item, null for pair rules.
    """
    count = items.select(F.col("item"), F.col("freq"))
    three = (triple_confidences(pairs, triples)
             .join(count.toDF("antecedent_1", "n1"), "antecedent_1").join(count.toDF("antecedent_2", "n2"), "antecedent_2"))
    first = F.col("n1") <= F.col("n2")
    three = three.select(F.when(first, F.col("antecedent_1")).otherwise(F.col("antecedent_2")).alias("key"),
                         F.when(first, F.col("antecedent_2")).otherwise(F.col("antecedent_1")).alias("other"), "consequent", "confidence")
    two = pair_confidences(items, pairs).select(F.col("antecedent").alias("key"), F.lit(None).cast("string").alias("other"),
                                                "consequent", "confidence")
    return two.unionByName(three)


def suggestions(asked: pa.Table, rules: pa.Table, n: int) -> pa.Table:
    """(row, item, score): up to ``n`` items for each row of ``asked``, by rules (other, consequent, confidence)
    whose first antecedent all these rows hold.

    Rules are tried from the most confident on, each for all rows at once. An item that was suggested to
    a row is closed to it like one that it holds.
    """
    order = np.lexsort([rules["consequent"].to_numpy(), -rules["confidence"].to_numpy()])
    other, item, score = (rules[name].to_numpy()[order] for name in ("other", "consequent", "confidence"))
    baskets = asked["codes"].combine_chunks()
    codes, row = baskets.flatten().to_numpy(), np.repeat(np.arange(len(baskets)), baskets.value_lengths().to_numpy())
    known = np.unique(np.concatenate([other, item]))
    place = np.minimum(np.searchsorted(known, codes), len(known) - 1)
    used = known[place] == codes
    held = bit_rows(place[used], row[used], len(known), len(baskets))
    closed = held.copy()
    everyone = np.arange(len(baskets))
    waiting = bit_rows(np.zeros_like(everyone), everyone, 1, len(baskets))[0]
    given = np.zeros(len(baskets), np.int64)
    found = [(np.empty(0, np.int64), 0, 0.0)]
    for first, second, confidence in zip(other, item, score):
        at = np.searchsorted(known, second)
        hits = waiting & ~closed[at]
        if first:
            hits &= held[np.searchsorted(known, first)]
        if not hits.any():
            if not waiting.any():
                break
            continue
        who = np.flatnonzero(np.unpackbits(hits.view(np.uint8), bitorder="little"))
        closed[at] |= hits
        given[who] += 1
        full = who[given[who] == n]
        waiting &= ~bit_rows(np.zeros_like(full), full, 1, len(baskets))[0]
        found.append((who, second, confidence))
    sizes = [len(who) for who, _, _ in found]
    return pa.table({"row": asked["row"].combine_chunks().take(pa.array(np.concatenate([who for who, _, _ in found]))),
                     "item": np.repeat(np.array([x for _, x, _ in found], np.int32), sizes),
                     "score": np.repeat(np.array([x for _, _, x in found], np.float64), sizes)})


def apply_rules(held: DataFrame, index: DataFrame, n: int, key: str = "session_id", col: str = "basket",
                together: int = 16_384) -> DataFrame:
    """(``key``, recommendations): for each row of ``held`` up to ``n`` items it lacks, the most confident first.

    An item counts with the most confident rule that suggests it; ties go to the smaller item. Rows to
    which no rule applies get an empty list. ``key`` must be unique, ``col`` holds distinct items.

    Rows meet the rules of each item they hold, about ``together`` rows at a time, and take no more than
    ``n`` suggestions from there: an item behind ``n`` others of one antecedent is behind them in the end.
    """
    spark = held.sparkSession
    ship_package(spark)
    names = index.select(F.explode(F.array("key", "other", "consequent")).alias("item")).filter("item is not null").distinct()
    coded = stored_frame(global_rank(names, [F.col("item")], "code"), "codes")  # codes are in the order of items
    rows = stored_frame(held.select(F.col(key).alias("row"), F.explode(col).alias("item")).join(coded, "item").groupBy("row")
                        .agg(F.collect_list("code").alias("codes")), "coded_rows")

    def code(name: str) -> DataFrame:
        return coded.select(F.col("item").alias(name), F.col("code").alias(f"{name}_code"))

    asking = index.select("key").distinct().join(code("key"), "key").select(F.col("key_code").alias("key"))
    parts = stored_frame(rows.select(F.explode("codes").alias("key")).join(asking, "key", "left_semi").groupBy("key").agg(
        F.ceil(F.count(F.lit(1)) / F.lit(together)).cast("int").alias("parts")), "parts")
    rules = (index.join(code("key"), "key").join(code("consequent"), "consequent").join(code("other"), "other", "left")
             .select(F.col("key_code").alias("key"), F.coalesce("other_code", F.lit(0)).alias("other"),
                     F.col("consequent_code").alias("consequent"), "confidence")
             .join(parts, "key").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    asked = (rows.select("row", "codes", F.explode("codes").alias("key")).join(parts, "key")
             .withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int")))
    tasks = 4 * spread_partitions(held)

    def suggest(few: pa.Table, by: pa.Table) -> pa.Table:
        return suggestions(few, by, n)

    kind = held.select(F.col(key).alias("row")).schema["row"].dataType.simpleString()
    scored = (asked.select("key", "part", "row", "codes").repartition(tasks, "key", "part").groupBy("key", "part")
              .cogroup(rules.select("key", "part", "other", "consequent", "confidence").repartition(tasks, "key", "part")
                       .groupBy("key", "part"))
              .applyInArrow(suggest, f"row {kind}, item int, score double"))
    scored = scored.repartition(tasks, "row").groupBy("row", "item").agg(F.max("score").alias("score"))
    best = Window.partitionBy("row").orderBy(F.col("score").desc(), F.col("item").asc())
    top = (scored.withColumn("_r", F.row_number().over(best)).filter(F.col("_r") <= n).join(coded.toDF("name", "item"), "item")
           .groupBy(F.col("row").alias(key)).agg(F.sort_array(F.collect_list(F.struct("_r", "name")))["name"].alias("recommendations")))
    return held.select(key).join(top, key, "left").select(
        key, F.coalesce("recommendations", F.array().cast("array<string>")).alias("recommendations"))
