"""Property tests: random small inputs against brute-force answers."""

from __future__ import annotations

import itertools
from collections import Counter

from compare import rows_of
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quarry.functions.combos import grouped_pairs, sorted_pairs, sorted_triples
from quarry.operators import itemsets as its
from quarry.operators.sketches import lossy_counts

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

small_lists = st.lists(st.lists(st.integers(0, 40), max_size=12), min_size=1, max_size=6)
baskets_st = st.lists(st.lists(st.sampled_from("abcdefg"), max_size=6), min_size=1, max_size=25)


@SETTINGS
@given(lists=small_lists, block=st.integers(2, 6))
def test_generators_match_combinations(spark, lists, block):
    rows = [(i, sorted(set(xs))) for i, xs in enumerate(lists)]
    df = spark.createDataFrame(rows, "k int, xs array<int>")
    pairs = sorted((r.k, r.a, r.b) for r in sorted_pairs(df, "xs", keep=["k"], block=block).collect())
    assert pairs == sorted((k, a, b) for k, xs in rows for a, b in itertools.combinations(xs, 2))
    triples = sorted((r.k, r.a, r.b, r.c) for r in sorted_triples(df, "xs", keep=["k"], spread_over=block).collect())
    assert triples == sorted((k, *t) for k, xs in rows for t in itertools.combinations(xs, 3))
    flat = spark.createDataFrame([(k, x) for k, xs in enumerate(lists) for x in xs], "k int, x int")
    grouped = sorted((r.k, r.a, r.b) for r in grouped_pairs(flat, "k", "x", block).collect())
    assert grouped == pairs


@SETTINGS
@given(baskets=baskets_st, min_count=st.integers(1, 4))
def test_apriori_levels_match_brute_force(spark, baskets, min_count):
    sets = [sorted(set(b)) for b in baskets]
    df = spark.createDataFrame([(s,) for s in sets], "basket array<string>")
    counts = Counter(t for s in sets for size in (1, 2, 3) for t in itertools.combinations(s, size))
    frequent = {t: c for t, c in counts.items() if c >= min_count}
    items = its.frequent_items(df, min_count)
    pairs = its.frequent_pairs(df, min_count, items)
    triples = its.frequent_triples(df, min_count, pairs)
    assert {(r.item,): r.freq for r in items.collect()} == {t: c for t, c in frequent.items() if len(t) == 1}
    assert {(r.item_a, r.item_b): r.freq for r in pairs.collect()} == {t: c for t, c in frequent.items() if len(t) == 2}
    assert {(r.item_a, r.item_b, r.item_c): r.freq for r in triples.collect()} == {
        t: c for t, c in frequent.items() if len(t) == 3}


@SETTINGS
@given(baskets=baskets_st, eps=st.sampled_from([0.05, 0.1, 0.3]), parts=st.integers(1, 4))
def test_lossy_counts_within_bounds(spark, baskets, eps, parts):
    sets = [sorted(set(b)) for b in baskets]
    df = spark.createDataFrame([(s,) for s in sets], "basket array<string>").repartition(parts)
    est = dict(rows_of(lossy_counts(df, "basket", eps)))
    true = Counter(x for s in sets for x in s)
    for item, c in true.items():
        assert c - eps * len(sets) <= est.get(item, 0) <= c


@SETTINGS
@given(days=st.lists(st.tuples(st.integers(1, 40), st.sampled_from([295.0, 305.0, None])), min_size=1, max_size=30,
                     unique_by=lambda t: t[0]),
       length=st.integers(1, 6))
def test_comfort_windows_match_brute_force(spark, days, length):
    import datetime as dt

    from quarry.operators import weather as wx
    rows = sorted(days)
    df = spark.createDataFrame([("C", d, t, 70.0, 1.0) for d, t in rows],
                               "city string, day_of_year int, temperature double, humidity double, wind_speed double")
    got = sorted(r.start_date for r in wx.comfort_windows(df, length, 2021).collect())
    lo, hi = (length - 1) // 2, length // 2
    expected = []
    for i, (d, _) in enumerate(rows):
        if i - lo >= 0 and i + hi < len(rows) and all(
                t is not None and 290 < t < 300 for _, t in rows[i - lo:i + hi + 1]):
            expected.append(dt.date(2021, 1, 1) + dt.timedelta(days=d - lo - 1))
    assert got == sorted(expected)


@SETTINGS
@given(days=st.lists(st.tuples(st.integers(1, 30), st.sampled_from([295.0, 305.0, None])), min_size=1, max_size=25,
                     unique_by=lambda t: t[0]),
       length=st.integers(1, 5))
def test_comfort_window_sums_match_brute_force(spark, days, length):
    from quarry.operators import weather as wx
    rows = sorted(days)
    df = spark.createDataFrame([("C", d, t, 70.0, 1.0) for d, t in rows],
                               "city string, day_of_year int, temperature double, humidity double, wind_speed double")
    got = {r.day_of_year: (r.temperature_ok, r.temperature_sum) for r in wx.comfort_window_sums(df, length).collect()}
    lo, hi = (length - 1) // 2, length // 2
    flags = [None if t is None else int(290 < t < 300) for _, t in rows]
    for i, (d, _) in enumerate(rows):
        frame = [f for f in flags[max(0, i - lo):i + hi + 1] if f is not None]
        assert got[d] == (flags[i], sum(frame) if frame else None)


# Made-up adjacency text for the test, with blanks, empty pieces, signs and non-integers.
piece = st.one_of(st.integers(1, 9).map(str), st.sampled_from(["", " 3", "4 ", "x", "+2", "-1", "1.5"]))


@SETTINGS
@given(lines=st.lists(st.tuples(st.integers(1, 5), st.one_of(st.none(), st.lists(piece, max_size=5).map(",".join))),
                      min_size=1, max_size=12))
def test_friend_parsing_matches_python(spark, lines):
    import re

    from quarry.operators import graph as g
    df = spark.createDataFrame(lines, "user_id bigint, friends string")
    accepted, quarantined = g.parse_lines(df)
    got = dict(rows_of(g.merge_lists(accepted)))
    merged, bad = {}, 0
    for user, text in lines:
        pieces = [p.strip(" ") for p in (text or "").split(",") if p.strip(" ") != ""]
        if any(not re.fullmatch(r"[+-]?[0-9]+", p) for p in pieces):
            bad += 1
            continue
        merged.setdefault(user, set()).update(int(p) for p in pieces if int(p) != user)
    assert got == {u: sorted(v) for u, v in merged.items()}
    assert quarantined.count() == bad


@SETTINGS
@given(text=st.text(alphabet=st.sampled_from(list("ab \t\n\r\x0b\x0c é")), max_size=20))
def test_tokens_split_on_ascii_whitespace_only(spark, text):
    import re

    from quarry.functions.tokens import tokens
    df = spark.createDataFrame([(text,)], "items string")
    assert df.select(tokens("items")).collect()[0][0] == re.findall(r"[^ \t\n\x0b\x0c\r]+", text)


@SETTINGS
@given(graph=st.dictionaries(st.integers(1, 9), st.lists(st.integers(1, 12), max_size=6), min_size=1, max_size=8),
       n=st.integers(1, 3))
def test_recommendations_match_brute_force(spark, graph, n):
    from quarry.operators import graph as g
    rows = [(u, ",".join(map(str, fs))) for u, fs in graph.items()]
    accepted, _ = g.parse_lines(spark.createDataFrame(rows, "user_id bigint, friends string"))
    got = dict(rows_of(g.recommend(accepted, n)))
    lists = {u: {f for f in fs if f != u} for u, fs in graph.items()}
    mutual = Counter(pair for fs in lists.values() for pair in itertools.combinations(sorted(fs), 2))
    friends = {(min(u, f), max(u, f)) for u, fs in lists.items() for f in fs}
    cands = {}
    for (a, b), c in mutual.items():
        if (a, b) not in friends:
            cands.setdefault(a, []).append((-c, b))
            cands.setdefault(b, []).append((-c, a))
    expected = {u: [] for u in graph}
    for u, cs in cands.items():
        expected[u] = [v for _, v in sorted(cs)[:n]]
    assert got == expected
    small = sorted(rows_of(g.mutual_counts(g.links(accepted), block=2)))
    assert small == sorted((a, b, c) for (a, b), c in mutual.items())


request_time_text = st.one_of(st.none(), st.sampled_from(["01/02/2016 10:00:00 AM", "01/02/2016 10:00:00 PM",
                                                          "12/30/2015 11:59:59 PM", "02/30/2016 01:00:00 AM",
                                                          "garbage"]))


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["k1", "k2"]), request_time_text, request_time_text,
                               st.sampled_from(["Open", "Closed", None])), min_size=1, max_size=10))
def test_latest_version_matches_brute_force(spark, rows):
    import datetime as dt

    from quarry.operators.latest import latest_requests

    def parse(t):
        try:
            return dt.datetime.strptime(t, "%m/%d/%Y %I:%M:%S %p") if t else None
        except ValueError:
            return None

    def rank(r):
        key, updated, closed, status = r
        texts = (None, closed, status, None, None, None, updated)
        return (parse(updated) is not None, parse(updated) or dt.datetime.min,
                parse(closed) is not None, parse(closed) or dt.datetime.min,
                tuple((t is not None, t or "") for t in texts))

    full = [(k, None, c, s, None, None, None, u) for k, u, c, s in rows]
    df = spark.createDataFrame(full, "unique_key string, created_date string, closed_date string, status string, "
                                     "agency string, complaint_type string, borough string, "
                                     "resolution_action_updated_date string")
    got = {r.unique_key: (r.resolution_action_updated_date, r.closed_date, r.status)
           for r in latest_requests(df).collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        best = max((r for r in rows if r[0] == k), key=rank)
        expected[k] = (best[1], best[2], best[3])
    assert got == expected
