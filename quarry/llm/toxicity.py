"""Toxicity by a support vector machine on a string kernel that tolerates gaps and inserted characters.

Two words are alike as far as they share subsequences of four characters, where a gap lowers the
weight instead of breaking the match. Landmark words (Nyström's method) turn the kernel into a vector
space, in which a linear machine is trained. As its decision is a sum over landmarks of sums over
subsequences, it folds into one weight for each subsequence, and no kernel is evaluated to score.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import mix, running_hash, stretch_hash, text_blocks, words
from quarry.session import ship_package
from quarry.sources.tables import read_table

SPAN = 6  # characters from the first to the last of a subsequence
DECAY = 0.8
SYMBOLS = 64
CODES = 1 << 20  # subsequences are hashed to so many places
START, STOP = 62, 63
LONGEST = 32  # longer words are scored in overlapping pieces


def _symbols() -> np.ndarray:
    """Letters without case are 1 to 26, digits and signs that stand for a letter count as it, bytes of
    longer characters share the rest, and anything else is 0, which words are read without."""
    out = np.zeros(256, np.int64)
    for b in range(128):
        if chr(b).isalpha():
            out[b] = ord(chr(b).lower()) - 96
    for sign, letter in zip("013457@", "oieasta"):
        out[ord(sign)] = out[ord(letter)]
    out[128:] = 27 + np.arange(128) % 34
    return out


SYMBOL = _symbols()


def units(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, end) of the words of each text; letters that stand alone one after another are one
    word, and long words are cut to pieces that overlap by half."""
    rows, starts, ends, _ = words(data, offsets, lower=False)
    single = ends - starts == 1
    joins = np.zeros(len(rows), bool)
    joins[1:] = single[1:] & single[:-1] & (rows[1:] == rows[:-1]) & (starts[1:] - ends[:-1] <= 2)
    first = np.flatnonzero(~joins)
    last = np.append(first[1:], len(rows)) - 1 if len(first) else first
    rows, starts, ends = rows[first], starts[first], ends[last]
    pieces = np.maximum(1, -(-(ends - starts - LONGEST // 2) // (LONGEST // 2)))
    step = (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * (LONGEST // 2)
    rows, starts, ends = (np.repeat(x, pieces) for x in (rows, starts, ends))
    starts = starts + step
    return rows, starts, np.minimum(ends, starts + LONGEST)


def subsequences(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, code, weight) of every subsequence of four characters within SPAN of each word, which
    has a mark before its first and after its last character."""
    sizes = ends - starts + 2
    word = np.repeat(np.arange(len(sizes)), sizes)
    begin = np.cumsum(sizes) - sizes
    place = np.arange(len(word)) - begin[word] - 1
    text = SYMBOL[data[np.clip(starts[word] + place, 0, max(0, len(data) - 1))]] if len(data) else word
    text[begin], text[begin + sizes - 1] = START, STOP
    word, text = word[text > 0], text[text > 0]  # signs between letters don't part them
    out = []
    for a, b, c in combinations(range(1, SPAN), 3):
        fine = np.flatnonzero(word[c:] == word[:-c]) if len(text) > c else word[:0]
        code = ((text[fine] * SYMBOLS + text[fine + a]) * SYMBOLS + text[fine + b]) * SYMBOLS + text[fine + c]
        out.append((word[fine], (mix(code.astype(np.uint64)) % np.uint64(CODES)).astype(np.int64), np.full(len(fine), DECAY ** (c + 1))))
    return tuple(np.concatenate(x) for x in zip(*out))


def decisions(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    word, code, weight = subsequences(data, starts, ends)
    length = np.sqrt(np.bincount(word, weight**2, len(starts)))
    return np.bincount(word, weight * weights[code], len(starts)) / np.maximum(length, 1e-9) + bias


def fit_words(positive: dict[str, int], negative: dict[str, int], landmarks: int = 300, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """A weight for each subsequence and a bias, from a squared-hinge machine on Nyström features.

    Both classes are words, most telling first, with the number of their places, which is how
    much an error on them costs.
    """
    listed = [x.encode() for x in [*positive, *negative]]
    data = np.frombuffer(b"".join(listed), np.uint8)
    ends = np.cumsum([len(x) for x in listed])
    starts = ends - [len(x) for x in listed]
    word, code, weight = subsequences(data, starts, ends)
    weight = weight / np.maximum(1e-9, np.sqrt(np.bincount(word, weight**2, len(listed))))[word]
    half = min(landmarks * 4 // 5, len(positive))
    chosen = np.concatenate([np.arange(half), len(positive) + np.arange(min(landmarks - half, len(negative)))])
    column = np.full(len(listed), -1)
    column[chosen] = np.arange(len(chosen))
    own = column[word] >= 0
    codes = np.unique(code[own])  # only these can match a landmark
    marks = np.zeros((len(codes), len(chosen)))
    np.add.at(marks, (np.searchsorted(codes, code[own]), column[word[own]]), weight[own])
    shared = np.flatnonzero(np.isin(code, codes))
    order, at = shared[np.argsort(word[shared], kind="stable")], np.searchsorted(codes, code)
    kernel = np.zeros((len(listed), len(chosen)))
    for some in np.array_split(order, 1 + len(order) // 100_000):
        first = np.flatnonzero(np.diff(word[some], prepend=-1))
        if len(first):
            kernel[word[some][first]] += np.add.reduceat(marks[at[some]] * weight[some, None], first)
    values, vectors = np.linalg.eigh(kernel[chosen])
    root = vectors / np.sqrt(np.maximum(values, 1e-3))
    x = np.hstack([kernel @ root, np.ones((len(listed), 1))])
    y = np.where(np.arange(len(listed)) < len(positive), 1.0, -1.0)
    cost = np.concatenate([np.array(list(c.values()), float) / sum(c.values()) for c in (positive, negative)]) * len(y)

    def loss(w: np.ndarray) -> float:
        return float(w @ w / penalty + cost @ np.maximum(0, 1 - y * (x @ w)) ** 2)

    w = np.zeros(x.shape[1])
    for _ in range(40):  # each step solves for the words now inside the margin, and shortens if that overshoots
        inside = y * (x @ w) < 1
        a = x[inside] * cost[inside, None]
        step = np.linalg.solve(a.T @ x[inside] + np.eye(len(w)) / penalty, a.T @ y[inside]) - w
        size = next((0.5**k for k in range(12) if loss(w + 0.5**k * step) < loss(w) - 1e-9), 0.0)
        w = w + size * step
        if size * np.abs(step).max() < 1e-5:
            break
    weights = np.zeros(CODES, np.float32)
    weights[codes] = marks @ (root @ w[:-1])
    return weights, float(w[-1])


def word_labels(docs: DataFrame) -> tuple[dict[str, int], dict[str, int]]:
    """Words of toxic texts that clean texts hardly use, and words of clean texts, with the numbers
    of their places, frequent first.

    ``docs`` has ``text`` and ``toxic``. A word counts once for each word that stands before it, so
    that copies of a text don't make its other words look toxic. At most 2,000 and 20,000 words are returned.
    """
    def count(batches):
        for batch in batches:
            toxic = np.asarray(batch.column("toxic").to_numpy(zero_copy_only=False), bool)
            for first, _, data, offsets in text_blocks(batch.column("text")):
                rows, starts, ends = units(data, offsets)
                raw = data.tobytes().lower()
                names = [raw[a:b].decode(errors="ignore") for a, b in zip(starts.tolist(), ends.tolist())]
                before = [""] + names[:-1]
                if not names:
                    continue
                found = {*zip(names, before, toxic[first + rows].tolist())}
                yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*found), (pa.string(), pa.string(), pa.bool_()))],
                                      names=["word", "before", "toxic"])

    places = docs.select("text", "toxic").mapInArrow(count, "word string, before string, toxic boolean").distinct()
    seen = places.where("word != ''").groupBy("word").agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("clean"))
    bad = seen.where("bad >= 5 and clean * 20 <= bad").orderBy(F.desc("bad"), "word").limit(2000)
    clean = seen.where("clean >= 1 and clean * 20 > bad").orderBy(F.desc("clean"), F.xxhash64("word")).limit(20_000)
    return {r["word"]: r["bad"] for r in bad.collect()}, {r["word"]: r["clean"] for r in clean.collect()}


def top_two(docs: DataFrame, weights: np.ndarray, bias: float) -> DataFrame:
    """Replace ``text`` by ``_first`` and ``_second``: the decisions on its two worst words."""
    model = docs.sparkSession.sparkContext.broadcast((weights, bias))
    kept = [c for c in docs.columns if c != "text"]

    def judge(batches):
        for batch in batches:
            best = np.full((2, batch.num_rows), -2.0)
            for first, last, data, offsets in text_blocks(batch.column("text")):
                rows, starts, ends = units(data, offsets)
                if not len(rows):
                    continue
                _, spot, same = np.unique(stretch_hash(running_hash(data), starts, ends), return_index=True, return_inverse=True)
                value = np.clip(decisions(data, starts[spot], ends[spot], *model.value)[same], -2, 2)
                order = np.lexsort([-value, rows])
                rows, value = rows[order], value[order]
                start = np.flatnonzero(np.diff(rows, prepend=-1))
                best[0, first + rows[start]] = value[start]
                more = start[(np.append(start[1:], len(rows)) - start) > 1]
                best[1, first + rows[more]] = value[more + 1]
            yield pa.record_batch([*(batch.column(c) for c in kept), pa.array(best[0]), pa.array(best[1])], names=[*kept, "_first", "_second"])

    schema = docs.select(*kept, F.lit(0.0).alias("_first"), F.lit(0.0).alias("_second")).schema
    return docs.select(*kept, "text").mapInArrow(judge, schema)


def fit_chance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic weights for the columns of ``x`` and a constant, by Newton's method."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 16_000) -> DataFrame:
    """Replace ``text`` by ``score``, the chance from 0 to 1 that its ``toxic`` label is 1.

    Learns from at most ``sample`` rows of ``labels`` (doc_id, toxic): half of their texts give words
    to tell apart, the other half turns decisions into chances. A text is as toxic as its two worst
    words. Null and empty texts get the score of a text with nothing toxic; repeated rows score alike.
    Without labels of both kinds every score is the share of toxic labels (0 without any).
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.drop("score")
    some = spark.createDataFrame(
        labels.select("doc_id", (F.col("toxic") == 1).alias("toxic")).dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect(),
        "doc_id long, toxic boolean")
    known = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")
    half = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2))
    positive, negative = word_labels(known.where(half == 0))
    if not positive or not negative:
        share = some.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
        return docs.drop("text").withColumn("score", F.lit(float(share)))
    weights, bias = fit_words(positive, negative)
    judged = top_two(known.where(half == 1), weights, bias).toPandas()
    a, b, c = map(float, fit_chance(judged[["_first", "_second"]].to_numpy(float), judged["toxic"].to_numpy(float)))
    chance = 1 / (1 + F.exp(-(F.col("_first") * a + F.col("_second") * b + c)))
    return top_two(docs, weights, bias).withColumn("score", chance).drop("_first", "_second")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a quarter of them is held out from training."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))
    scored = score_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), labels.where(~held_out))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
