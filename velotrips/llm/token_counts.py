"""Token counts of documents, with a cache of the contents already counted.

A content is known by the SHA-256 digest of its normalised text (a null text counts as empty; any
further rewriting could change the count) together with the digest of the tokenizer: its file and
the library's version. Documents are joined to the stored counts by these digests. Only contents
that have none are encoded, once each however many documents share them, and their counts are
appended to the cache. Counts of an edited or upgraded tokenizer never mix with older ones.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotrips.session import fresh_dir
from velotrips.sources.landing import read_table

CONTEXT_TOKENS = 1024
ENCODE_CHARS = 200_000  # characters handed to the tokenizer at once; a longer text goes alone
CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"


def _counter(tokenizer_json: bytes):
    """A function from texts to token counts, without added special tokens, cuts or padding."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def counts(texts: list[str]) -> list[int]:
        return [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    return counts


def tokenizer_digest(tokenizer_json: bytes) -> str:
    import tokenizers

    return hashlib.sha256(tokenizers.__version__.encode() + b"\0" + tokenizer_json).hexdigest()


def stored_counts(spark: SparkSession, cache_dir: str) -> DataFrame:
    """The cache's rows; a cache that has not been written yet is empty."""
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def _encoded(misses: DataFrame, tokenizer_json: bytes) -> DataFrame:
    shared = misses.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _counter(shared.value)
        for batch in batches:
            found, group, size = [], [], 0
            for text in batch.column("text"):
                group.append(text.as_py())
                size += len(group[-1])
                if size >= ENCODE_CHARS:
                    found += counts(group)
                    group, size = [], 0
            found += counts(group)
            yield pa.RecordBatch.from_arrays([batch.column("content"), pa.array(found, pa.int64())], ["content", "n_tokens"])

    return misses.select("content", "text").mapInArrow(run, "content binary, n_tokens long")


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Tokens of each document's whole text: ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit``.

    ``tokenizer_path`` is a tokenizer file that the driver can read; ``cache_dir`` a folder in a
    store that all executors share. One row per input row, repeated rows and null ids included. A
    null text has no bytes and no tokens. Two runs that append the same content at once leave two
    equal rows, which readers merge. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        tokenizer_json = file.read()
    version = tokenizer_digest(tokenizer_json)
    text = F.coalesce(F.col("text"), F.lit(""))
    contents = docs.select("doc_id", text.alias("text")).withColumn("content", F.unhex(F.sha2("text", 256)))

    def known() -> DataFrame:
        rows = stored_counts(spark, cache_dir).where(F.col("tokenizer") == version)
        return rows.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))

    stored = known()
    misses = contents.select("content", "text")
    if not stored.isEmpty():
        misses = misses.join(stored, "content", "left_anti")
    misses = misses.groupBy("content").agg(F.first("text").alias("text"))
    _encoded(misses, tokenizer_json).select(F.lit(version).alias("tokenizer"), "content", "n_tokens").write.mode(
        "append"
    ).parquet(cache_dir)

    sizes = contents.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
    return sizes.join(known(), "content", "left").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    )


def document_token_counts(
    spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, cache_dir: str | None = None
) -> DataFrame:
    """Token counts of the ``documents`` table.

    The tokenizer defaults to ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
    Scheduled runs pass the cache of earlier ones; without it, the run starts a new cache.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, tables_dir, "documents"), path, cache_dir or fresh_dir(spark, "token-counts"))
