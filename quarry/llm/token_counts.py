"""Token counts through a digest cache: each distinct text is encoded once per tokenizer version.

The cache is a Parquet folder of (digest, n_tokens), one subfolder per tokenizer digest. A run joins
the digests of its texts to it, encodes the texts it lacks and appends their counts.
"""

from __future__ import annotations

import hashlib
import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import fresh_dir, ship_package
from quarry.sources.tables import read_table

STORED = "digest binary, n_tokens long"

# A single blank between two words always starts a new piece in byte-level tokenizers, so the texts
# may be cut there and the counts of the parts added.
CUT = re.compile(r"(?<=\S) (?=\S)")
KEPT_PARTS = 300_000


class Counter:
    """Counts tokens of texts with one tokenizer file, given as bytes and its file name's ending."""

    def __init__(self, ending: str, model: bytes):
        self.known: dict[str, int] = {}
        self.by_part = False
        if ending == ".model":
            import sentencepiece

            pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
            self.encode = lambda texts: [len(x) for x in pieces.encode(texts, num_threads=1)]
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import json

        import tokenizers

        whole = tokenizers.Tokenizer.from_str(model.decode())
        whole.no_truncation()
        whole.no_padding()
        self.encode = lambda texts: [len(x) for x in whole.encode_batch_fast(texts, add_special_tokens=False)]
        form = json.loads(model)
        cut = form.get("pre_tokenizer") or {}
        specials = [t["content"] for t in form.get("added_tokens", [])]
        self.by_part = (form.get("normalizer") is None and cut.get("type") == "ByteLevel"
                        and cut.get("use_regex", True) and not cut.get("add_prefix_space")
                        and not any(" " in t for t in specials))

    def count(self, texts: list[str]) -> list[int]:
        if not self.by_part:
            return [self.encode([text])[0] for text in texts]
        out = []
        known = self.known
        for text in texts:
            first, *rest = CUT.split(text)
            parts = [first, *[" " + x for x in rest]]
            missing = list({x for x in parts if x not in known})
            if len(known) + len(missing) > KEPT_PARTS:
                known.clear()
                missing = list(set(parts))
            for at in range(0, len(missing), 10_000):
                some = missing[at: at + 10_000]
                known.update(zip(some, self.encode(some)))
            out.append(sum(map(known.__getitem__, parts)))
        return out


@lru_cache(maxsize=2)
def _counter(version: str, ending: str, model) -> Counter:
    return Counter(ending, model.value)


def count_tokens(docs: DataFrame, tokenizer: str, cache_dir: str | None = None, text: str = "text") -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` to every row of ``docs``; ``text`` is dropped.

    ``tokenizer`` is the path of a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file. Counts
    hold no begin, end or other added tokens. A null text counts as an empty one; repeated texts and
    rows each get their count. ``cache_dir`` keeps counts between runs; without it the cache is a new
    folder of this run. Columns named like the added ones are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, "rb") as file:
        model = file.read()
    version, ending = hashlib.sha256(model).hexdigest(), os.path.splitext(tokenizer)[1]
    folder = f"{cache_dir or fresh_dir(spark, 'token-counts')}/tokenizer={version}"
    shared = spark.sparkContext.broadcast(model)  # a vocabulary file: a few MB, whatever the corpus

    def encode(batches):
        counter = _counter(version, ending, shared)
        for batch in batches:
            yield pa.record_batch([batch.column("digest"), pa.array(counter.count(batch.column("text").to_pylist()), pa.int64())],
                                  names=["digest", "n_tokens"])

    content = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.withColumns({"_digest": F.unhex(F.sha2(content, 256)), "n_bytes": F.octet_length(content).cast("long")})
    spark.createDataFrame([], STORED).write.mode("append").parquet(folder)
    stored = spark.read.schema(STORED).parquet(folder)
    distinct = keyed.groupBy(F.col("_digest").alias("digest")).agg(F.any_value(content).alias("text"))
    misses = distinct.join(stored, "digest", "left_anti").mapInArrow(encode, STORED)
    misses.write.mode("append").parquet(folder)
    counts = spark.read.schema(STORED).parquet(folder).groupBy(F.col("digest").alias("_digest")).agg(F.max("n_tokens").alias("n_tokens"))
    kept = [c for c in docs.columns if c not in (text, "n_bytes", "n_tokens")]
    return keyed.select(*kept, "n_bytes", "_digest").join(counts, "_digest").select(*kept, "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of ``limit`` tokens."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, path).withColumn("over_limit", F.col("n_tokens") > limit)
