"""Each operator against a brute-force version or a worked example, and on odd and empty tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from odd_rows import no_docs, odd_docs
from pyspark.sql import functions as F

from quarry.llm import (
    contamination,
    importance,
    language_model,
    mixing,
    near_duplicates,
    personal_data,
    repeated_passages,
    token_counts,
    toxicity,
    vector_search,
)

__all__ = ["no_docs", "odd_docs"]  # fixtures


def texts(n: int, size: int, seed: int = 0) -> list[str]:
    pick = random.Random(seed)
    letters = "abcdefghij"
    return [" ".join("".join(pick.choices(letters, k=pick.randint(2, 6))) for _ in range(size)) for _ in range(n)]


def frame(spark, listed, schema="doc_id long, text string"):
    return spark.createDataFrame(list(listed), schema)


# Token counts


def test_token_counts_equal_the_library_and_use_the_cache(spark, tmp_path, odd_docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    extra = frame(spark, [(20, "two  blanks \n and<|endoftext|> it's  "), (21, "tab\tand end ")])
    docs = odd_docs.select("doc_id", "text").union(extra)
    for _ in range(2):
        got = token_counts.count_tokens(docs.withColumn("own", F.col("text")), path, str(tmp_path / "cache")).collect()
        assert len(got) == docs.count()
        for row in got:
            own = row["own"] or ""
            assert row["n_tokens"] == len(library.encode(own, add_special_tokens=False)) and row["n_bytes"] == len(own.encode())
    stored = spark.read.parquet(str(tmp_path / "cache"))
    assert stored.count() == stored.select("digest").distinct().count()  # the second run found everything
    assert token_counts.count_tokens(no_docs, path).count() == 0


# Vector search


def brute_force(vectors, k):
    best = {}
    for i, a in vectors.items():
        scores = [(-float(a @ b / math.sqrt(a @ a) / math.sqrt(b @ b)), j) for j, b in vectors.items() if j != i]
        best[i] = [j for _, j in sorted(scores)[:k]]
    return best


def test_nearest_equals_brute_force_and_a_factor_trades_recall(spark):
    pick = np.random.default_rng(3)
    vectors = {i: pick.normal(size=6) + 3 * (i % 4) for i in range(400)}
    table = frame(spark, [(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    expected = brute_force(vectors, 5)

    def found(factor):
        out = {}
        for r in vector_search.nearest(table, table, factor=factor, shard_rows=150, block_rows=100).orderBy("rank").collect():
            out.setdefault(r["query_id"], []).append(r["vec_id"])
        return out

    assert found(1.0) == expected
    loose = found(1.5)
    assert sum(len({*loose[i]} & {*expected[i]}) for i in vectors) >= 0.9 * 5 * len(vectors)


def test_nearest_takes_odd_vectors(spark):
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [3.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [float("nan"), 1.0]),
            (7, [None, 1.0]), (8, [1.0, 0.0, 0.0]), (None, [1.0, 1.0]), (9, [0.0, 1.0]), (9, [0.0, 1.0])]
    table = frame(spark, rows, "vec_id long, embedding array<double>")
    got = [(r["query_id"], r["vec_id"]) for r in vector_search.nearest(table, table, k=2).orderBy("query_id", "rank").collect()]
    assert got == [(1, 2), (1, 3), (2, 1), (2, 3), (3, 1), (3, 2), (9, 1), (9, 2)]
    assert vector_search.nearest(table.limit(0), table).count() == 0


# Benchmark passages


def test_reordered_passages_are_found(spark, odd_docs, no_docs):
    item, other = texts(2, 40, seed=5)
    words = item.split()
    mixed = " ".join(words[20:]) + " in between " + " ".join(words[:20]).upper()
    docs = frame(spark, [(1, f"before {item} after"), (2, mixed), (3, " ".join(words[:12])), (4, other), (5, None)])
    benchmark = frame(spark, [(7, item), (8, None), (9, "too short")], "item_id long, text string")
    got = {r["doc_id"]: (r["item_id"], r["n_tiles"], r["coverage"]) for r in contamination.benchmark_matches(docs, benchmark).collect()}
    assert got == {1: (7, 1, 1.0), 2: (7, 2, 1.0)}
    assert contamination.benchmark_matches(odd_docs, benchmark).count() == 0
    assert contamination.benchmark_matches(no_docs, benchmark.limit(0)).count() == 0


def test_tiles_are_longest_first_and_do_not_overlap():
    item, text = np.array([1, 2, 3, 4, 5, 6, 7], np.uint64), np.array([5, 6, 7, 9, 1, 2, 3, 4, 5], np.uint64)
    assert contamination.tiles(item, text, 2) == [(0, 4, 5), (5, 1, 2)]


# Near duplicates


def test_near_duplicates_equal_brute_force(spark, odd_docs, no_docs):
    pick = random.Random(8)
    listed = []
    for i, base in enumerate(texts(25, 80, seed=9)):
        listed.append(base)
        for _ in range(3):
            words = base.split()
            for _ in range(pick.choice([0, 1, 1, 9])):
                words[pick.randrange(len(words))] = "changed"
            listed.append(" ".join(words))
    runs = [{tuple(t.split()[k: k + 5]) for k in range(len(t.split()) - 4)} for t in listed]
    group = list(range(len(listed)))
    for a in range(len(listed)):
        for b in range(a):
            if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(frame(spark, enumerate(listed))).collect()}
    assert got == dict(enumerate(group))
    odd = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in near_duplicates.near_duplicates(odd_docs).collect()}
    assert odd == {i: (1 if i == 2 else i, 0) for i in range(1, 10)}
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_a_chain_of_small_changes_is_one_class(spark):
    pick = random.Random(4)
    words = texts(1, 150, seed=10)[0].split()
    chain = []
    for _ in range(40):
        chain.append(" ".join(words))
        words[pick.randrange(len(words))] = "changed"
    pick.shuffle(chain)
    got = near_duplicates.near_duplicates(frame(spark, enumerate(chain))).collect()
    assert len(got) == len(chain) and {r["class_id"] for r in got} == {0}


def test_rare_shingles_join_all_similar_variants_of_one_text(spark):
    pick = random.Random(12)
    base, listed = texts(1, 120, seed=13)[0].split(), []
    for i in range(60):
        words = list(base)
        for k in range(pick.choice([1, 2, 3, 4])):
            words[pick.randrange(len(words))] = f"own{i}x{k}"
        listed.append(" ".join(words[: pick.choice([120, 120, 112])]))
    runs = [{tuple(t.split()[k: k + 5]) for k in range(len(t.split()) - 4)} for t in listed]
    pairs = [(a, b) for a in range(60) for b in range(a)]
    similar = {(a, b) for a, b in pairs if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b])}
    docs = frame(spark, enumerate(listed))
    found = near_duplicates.apart(docs, docs.select("doc_id", F.col("doc_id").alias("group")), 0.8, 5)
    got = {(max(r), min(r)) for r in found.collect()}
    assert similar and similar <= got and len(got) < len(pairs) / 2


def test_links_are_counted_among_all_variants_of_a_text(spark):
    pick = random.Random(14)
    base, listed = texts(1, 150, seed=15)[0].split(), []
    for i in range(70):
        words = list(base)
        for k in range(pick.choice([1, 2, 3, 4])):
            words[pick.randrange(len(words))] = f"own{i}x{k}"
        listed.append(" ".join(words))
    runs = [{tuple(t.split()[k: k + 5]) for k in range(146)} for t in listed]
    expected = {a: sum(a != b and len(r & s) >= 0.8 * len(r | s) for b, s in enumerate(runs)) for a, r in enumerate(runs)}
    docs = frame(spark, [*enumerate(listed), (100, listed[3]), (100, listed[3])])
    got = {r["doc_id"]: r["n_links"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == expected | {100: expected[3]} and max(got.values()) > 30
    different = near_duplicates.signatures(docs, 5, 1, 1).where("doc_id < 100").select(
        F.col("doc_id").alias("first"), "content", "n", F.lit(0).cast("long").alias("group"))
    blocks = near_duplicates.link_counts(docs, different, 0.8, 5, block_texts=20).collect()
    assert {r["first"]: r["n_links"] for r in blocks} == {i: n for i, n in expected.items() if n}


def test_prefixes_shorten_until_the_recall_is_reached():
    assert near_duplicates.prefix_length(16, 8, 0.8, 0.99) == 6
    assert near_duplicates.prefix_length(1, 8, 0.5, 0.99) == 1


# Repeated passages


def cut_repeats(listed, length):
    first, out = {}, {}
    for i, text in sorted(listed):
        raw = text.encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - length + 1):
            if first.setdefault(raw[at: at + length], i) < i:
                gone[at: at + length] = b"\1" * length
        spans = sum(g and not (at and gone[at - 1]) for at, g in enumerate(gone))
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        out[i] = (len(raw), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("shard_bytes", [2_000, 1 << 23])
def test_repeated_strings_are_cut_like_by_brute_force(spark, shard_bytes):
    pick = random.Random(4)
    shared = texts(5, 25, seed=1)
    listed = [(i, " ".join(pick.sample(shared, pick.randint(0, 3)) + [t])) for i, t in enumerate(texts(40, 20, seed=2))]
    listed += [(100, "ab" * 60), (101, "x" + "ab" * 40), (102, ""), (103, listed[0][1]), (104, "é" * 70), (105, "é" * 60)]
    got = repeated_passages.remove_repeated(frame(spark, listed), shard_bytes=shard_bytes).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == cut_repeats(listed, 50)


def test_a_passage_of_many_documents_is_spread_over_tasks(spark, monkeypatch):
    passage = texts(1, 12, seed=21)[0]
    listed = [(i, f"{a}{passage}{b}") for i, (a, b) in enumerate(zip(texts(1500, 12, seed=22), texts(1500, 12, seed=23)))]
    docs, dealt = frame(spark, listed), []
    group_by = type(docs).groupBy

    def watched(df, *keys):
        if keys == ("range",) and "text" in df.columns:
            dealt.append(df)
        return group_by(df, *keys)

    monkeypatch.setattr(type(docs), "groupBy", watched)
    got = repeated_passages.remove_repeated(docs, shard_bytes=20_000).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in got} == cut_repeats(listed, 50)
    sizes = [r["n"] for r in group_by(dealt[0], "range").agg(F.sum(F.octet_length("text")).alias("n")).collect()]
    assert max(sizes) < 3 * sum(sizes) / len(sizes)


def test_a_shard_sends_its_stretches_in_one_row_a_range(spark, monkeypatch):
    long = [" ".join(texts(400, 400, seed=s)) for s in (31, 32)]
    docs, dealt = frame(spark, [(i, f"{t} {i}") for i, t in enumerate(long * 2)]), []
    group_by = type(docs).groupBy

    def watched(df, *keys):
        if keys == ("range",) and "text" in df.columns:
            dealt.append(df)
        return group_by(df, *keys)

    monkeypatch.setattr(type(docs), "groupBy", watched)
    got = repeated_passages.remove_repeated(docs).collect()
    assert sum(r["n_bytes"] for r in got) > 3 << 20 and [r["n_removed"] > 0 for r in sorted(got)] == [False, False, True, True]
    sent = dealt[0].where(F.octet_length("text") > 0)
    assert sent.count() == sent.select("range").distinct().count() == 1


def test_repeated_strings_in_odd_rows(spark, odd_docs, no_docs):
    got = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_removed"]) for r in repeated_passages.remove_repeated(odd_docs).collect())
    assert len(got) == odd_docs.count() and (3, 0, 0) in got and got[1][2] == 0 and got[2][1] == got[2][2]
    assert repeated_passages.remove_repeated(no_docs).count() == 0


def test_suffix_array_is_sorted():
    text = np.frombuffer(b"banana bandana banana", np.uint8)
    array = repeated_passages.suffix_array(text, 50)
    assert array.tolist() == sorted(range(len(text)), key=lambda i: text.tobytes()[i:].ljust(30, b"\0"))
    shared = repeated_passages.common_prefixes(text, array, 50)
    assert shared.max() == 7  # "ana ban"


# Personal data


def test_checked_formats():
    # Addresses, numbers and names are made up for the test.
    text = "Mail a.b@c.example.org, host 10.0.0.256 or 10.0.0.255.7, card 4111 1111 1111 1111, not 4111111111111112, call +1 (988) 555-2485."
    found = [(personal_data.KINDS[k], text[a:b]) for a, k, b in personal_data.checked_spans(text)]
    assert found == [("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (988) 555-2485")]


def test_personal_data_is_found_and_redacted(spark, odd_docs, no_docs):
    # Made-up secrets and addresses.
    secrets = [hashlib.md5(str(i).encode()).hexdigest() for i in range(120)]
    listed = [(i, f"{t} password={s} {t} u{i}@mail.example.com") for i, (t, s) in enumerate(zip(texts(120, 20), secrets))]
    docs = frame(spark, listed)
    cleaned = " ".join(r["text"] for r in personal_data.redact(docs).collect())
    assert "@mail" not in cleaned and sum(s in cleaned for s in secrets) <= 6
    counts = personal_data.find_personal_data(odd_docs)
    assert counts.count() == odd_docs.count() and counts.agg(F.sum("n_email")).first()[0] == 0
    assert personal_data.find_personal_data(no_docs).count() == personal_data.redact(no_docs).count() == 0


def test_checked_formats_equal_plain_patterns():
    pick = random.Random(6)
    pieces = ["a.b", "@", "x-1.org", ".", " ", "-", "10", "255", "256", "4111", "1111", "+", "(", ")", "0049", "7", "%", "é", "1.2.3.4", "+1 988"]
    plain = {0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", 2: r"[0-9]([\x20-]?[0-9])+",
             3: r"\+[0-9][\x20().0-9-]+[0-9]"}
    for _ in range(3000):
        text = "".join(pick.choices(pieces, k=pick.randint(1, 25)))
        expected = []
        for kind, pattern in plain.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m.group())
                if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m.group().split("."))
                        or kind == 2 and 12 <= len(digits) <= 19 and personal_data.luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                    expected.append((m.start(), kind, m.end()))
        assert personal_data.checked_spans(text) == sorted(expected), text


def test_ordinary_numbers_stay_beside_phone_numbers(spark):
    # Made-up numbers.
    pick = random.Random(12)
    def digits(n):
        return "".join(pick.choices("0123456789", k=n))
    listed, ordinary = [], []
    for i, t in enumerate(texts(900, 25, seed=41)):
        wrong = next(n for n in (f"4{digits(15)}" for _ in range(99)) if not personal_data.luhn(n))
        plain = [f"2019-{pick.randint(10, 12)}-{pick.randint(10, 28)} 10:15", f"{digits(4)}.{digits(6)}", wrong]
        ordinary += plain
        listed.append((i, f"{t} {plain[0]} {t} {plain[1]} ordinary-hyphenated-words {plain[2]} call (0{digits(3)}) 555-{digits(4)} or +1 988 555 {digits(4)} {t}"))
    docs = frame(spark, listed)
    cleaned = " ".join(r["text"] for r in personal_data.redact(docs).collect())
    assert sum(n in cleaned for n in ordinary) >= 0.98 * len(ordinary)
    assert cleaned.count("<NUMBER>") + cleaned.count("<PHONE>") >= 0.9 * 2 * len(listed)
    models = [personal_data.fit_selector(docs.repartition(n), quota=300) for n in (2, 7)]
    assert (models[0].thresholds == models[1].thresholds).all()
    assert all((a == b).all() for x, y in zip(models[0].trees.trees, models[1].trees.trees) for a, b in zip(x, y))


def test_covered_stretches_equal_a_plain_search():
    pick = random.Random(3)
    for _ in range(300):
        spans = sorted((a, 0, a + pick.randint(1, 9)) for a in pick.choices(range(80), k=12))
        covered = personal_data.Covered(spans)
        for a in range(0, 90, 3):
            span = (a, 1, a + pick.randint(1, 12))
            assert covered.meets(span) == any(span[0] < b and c < span[2] for c, _, b in spans)
            assert personal_data.fills(span, spans) == any(
                c <= a + 1 and span[2] - 1 <= b and 2 * (span[2] - a) >= b - c for c, _, b in spans)


def test_unannounced_keys_and_spelled_out_addresses_are_redacted(spark):
    # Made-up keys and addresses.
    keys = [hashlib.md5(str(i).encode()).hexdigest() for i in range(150)]
    listed = [(i, f"{t} {k} {t} user{i} (at) mail{i} (dot) org {t} well-known-ordinary-words u{i}@mail.example.com")
              for i, (t, k) in enumerate(zip(texts(150, 20, seed=31), keys))]
    cleaned = [r["text"] for r in personal_data.redact(frame(spark, listed)).collect()]
    assert sum(k in " ".join(cleaned) for k in keys) <= 7 and sum("(at)" in t for t in cleaned) <= 7
    assert sum("well-known-ordinary-words" in t for t in cleaned) >= 143


# Selection and mixing


def test_importance_keeps_good_documents(spark, odd_docs, no_docs):
    good, junk = texts(300, 60, seed=1), [" ".join(w.upper() + "!!" for w in t.split()) for t in texts(100, 60, seed=2)]
    docs = frame(spark, enumerate(good + junk))
    labels = frame(spark, [(i, int(i < 300)) for i in range(0, 400, 2)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in importance.select_by_importance(docs, labels).collect()}
    assert len(kept & {*range(300)}) >= 297 and len(kept - {*range(300)}) <= 3
    assert importance.select_by_importance(odd_docs, labels.limit(0)).count() == odd_docs.count()
    assert importance.select_by_importance(no_docs, labels).count() == 0


def test_words_of_long_columns_take_little_room():
    column = pa.array([" ".join(texts(1, 2000, seed=i)) for i in range(300)])
    tracemalloc.start()
    found = sum(len(importance.features(data, offsets)[0]) for *_, data, offsets in importance.text_blocks(column, importance.BLOCK))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found >= 300 * (2000 + 1999) and peak < 64 << 20


@pytest.mark.parametrize("k", [1, 3, 4, 7])
def test_kth_largest(spark, k):
    values = [5.0, 1.0, 3.0, 3.0, 3.0, -2.5, 9.0]
    assert importance.kth_largest(frame(spark, [(v,) for v in values], "v double"), "v", k, bins=3) == sorted(values)[-k]


def test_shortages_go_to_siblings_first(spark):
    sizes = {("a", "en", "a1"): 10, ("a", "en", "a2"): 400, ("a", "de", "a3"): 400, ("b", "en", "b1"): 1000}
    leaves = frame(spark, [(*k, float(v)) for k, v in sizes.items()], "d string, l string, s string, capacity double")
    got = {r["s"]: r["quota"] for r in mixing.leaf_quotas(leaves, ["d", "l", "s"], {}, 800.0).collect()}
    assert got == pytest.approx({"a1": 10, "a2": 190, "a3": 200, "b1": 400})
    more = {r["s"]: r["quota"] for r in mixing.leaf_quotas(leaves, ["d", "l", "s"], {"d": {"b": 0}}, 5000.0).collect()}
    assert more == pytest.approx({"a1": 10, "a2": 400, "a3": 400})


def test_mix_reaches_its_quotas(spark, odd_docs, no_docs):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"), F.lit("web1").alias("source"),
                                   F.when(F.col("id") < 500, "en").otherwise("de").alias("lang"))
    got = {r["lang"]: r["n"] for r in mixing.mix_sources(docs, {"lang": {"en": 3, "de": 1}}).groupBy("lang").agg(F.sum("n_words").alias("n")).collect()}
    assert got == {"de": 450, "en": 1350}
    assert mixing.mix_sources(odd_docs, {}).where("epoch = 0").count() == odd_docs.count()
    assert mixing.mix_sources(no_docs, {}).count() == 0


# Models


def test_language_model_scores(spark, odd_docs, no_docs):
    chains = [" ".join(("red blue green " * 20).split()[k % 3:]) + " " + t for k, t in enumerate(texts(200, 5))]
    docs = frame(spark, enumerate(chains))
    got = {r["doc_id"]: r for r in language_model.score_texts(docs, docs.where("doc_id % 4 > 0")).collect()}
    tokens = {i: [*t.split(), None] for i, t in enumerate(chains)}
    counts = Counter(w for i, ws in tokens.items() if i % 4 for w in ws)
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    for i, ws in tokens.items():
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / total) for w in ws))
        assert got[i]["n_known"] == sum(w in counts for w in ws) and got[i]["n_tokens"] == len(ws)
    held = [got[i] for i in tokens if i % 4 == 0]
    assert sum(r["score"] for r in held) > 0.8 * sum(r["base_score"] for r in held)
    odd = language_model.score_texts(odd_docs, odd_docs).collect()
    assert len(odd) == odd_docs.count() and all(r["score"] < 0 for r in odd)
    assert language_model.score_texts(no_docs, no_docs).count() == 0
    assert language_model.score_texts(odd_docs, no_docs).count() == odd_docs.count()


def test_toxicity_tolerates_gaps(spark, odd_docs, no_docs):
    # The insults are made up for the test.
    pick = random.Random(6)
    listed = []
    for i, t in enumerate(texts(900, 30, seed=3)):
        words = t.split()
        if i % 3 == 0:
            for w in pick.sample(["wozzlup", "krutnix", "vompsty"], 2):
                words.insert(pick.randrange(len(words)), w)
        listed.append((i, " ".join(words)))
    clean = texts(1, 30, seed=99)[0]
    probes = [clean, f"{clean} wozzlup krutnix", f"{clean} w.o.z.z.l.u.p k r u t n i x", f"{clean} wozzzlup krutnnix"]
    labels = frame(spark, [(i, int(i % 3 == 0)) for i in range(900)], "doc_id long, toxic int")
    docs = frame(spark, [*listed, *((1000 + i, p) for i, p in enumerate(probes)), (2000, None)])
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, labels).where("doc_id >= 1000").collect()}
    assert got[1000] < 0.3 and got[2000] < 0.3 and min(got[1001], got[1002]) > 0.7 and got[1003] > got[1000]
    assert toxicity.score_toxicity(odd_docs, labels.limit(0)).where("score = 0").count() == odd_docs.count()
    assert toxicity.score_toxicity(no_docs, labels).count() == 0


def test_pipeline_runs_on_real_tables(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    before = spark.read.parquet(f"{folder}/documents.parquet")
    after = corpus_pipeline.run(spark, folder)
    assert after.columns == [*before.columns, "n_words", "epoch"] and 0 < after.select("doc_id").distinct().count() < before.count()
