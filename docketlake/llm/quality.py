"""Quality selection by importance resampling.

Two generative models, bags of hashed words and word pairs, are estimated from
target texts and from all raw texts.  A document's importance is the ratio of
its likelihoods under the two.  Documents are drawn without replacement in
proportion to it by adding Gumbel noise to the logarithm and keeping the
highest sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketlake.llm.text import mixed, slices, text_bytes, word_hashes
from docketlake.session import work_dir

BUCKETS = 10_000
_PAIR = np.uint64(0x9FB21C651E98DF25)


def _buckets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For ranges of texts: the bucket of each word and word pair, and the number of the text it is in."""
    data, starts = text_bytes(column)
    for low, high in slices(starts):
        codes, first = word_hashes(data[starts[low] : starts[high]], starts[low : high + 1] - starts[low])
        text = np.repeat(np.arange(high - low), np.diff(first))
        same = text[1:] == text[:-1]
        pairs = mixed(codes[:-1] * _PAIR + codes[1:])[same] if len(codes) else codes
        code = np.concatenate([codes, pairs]) % np.uint64(BUCKETS)
        yield low, high, code.astype(np.int64), np.concatenate([text, text[1:][same]])


def bucket_counts(texts: DataFrame, text: str) -> np.ndarray:
    """How often each bucket occurs in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, code, _ in _buckets(batch.column(0)):
                sums += np.bincount(code, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(sums)], ["bucket", "n"])

    sums = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        sums[bucket] = n
    return sums


def log_importance(spark: SparkSession, target: np.ndarray, raw: np.ndarray, text: str) -> Column:
    """Logarithm of the ratio of a text's likelihood under the target and the raw model; 0 without words."""
    share = [(x + 1) / (x.sum() + BUCKETS) for x in (target, raw)]
    shared = spark.sparkContext.broadcast(np.log(share[0] / share[1]))

    @F.arrow_udf("double")
    def ratio(column: pa.Array) -> pa.Array:
        out = np.zeros(len(column))
        for low, high, code, owner in _buckets(column):
            out[low:high] = np.bincount(owner, shared.value[code], high - low)
        return pa.array(out)

    return ratio.asNondeterministic()(F.col(text))


def _highest(spark: SparkSession, rows: DataFrame, by: str, k: int, path: str) -> DataFrame:
    """``rows`` with ``kept``, true for the ``k`` rows highest in ``by``; only one sorted part is ranked row by row."""
    parts = rows.repartitionByRange(F.desc(by)).withColumn("part", F.spark_partition_id())
    parts.write.parquet(path)
    parts = spark.read.parquet(path)
    before = 0
    for part, n in sorted(tuple(r) for r in parts.groupBy("part").count().collect()):
        if before + n > k:
            break
        before += n
    else:
        return parts.withColumn("kept", F.lit(True)).drop("part")
    rank = F.row_number().over(Window.partitionBy("part").orderBy(F.desc(by)))
    split = parts.where(F.col("part") == part).withColumn("kept", rank <= k - before)
    return parts.where(F.col("part") != part).withColumn("kept", F.col("part") < part).unionByName(split).drop("part")


def resample(spark: SparkSession, docs: DataFrame, target: DataFrame, key: str, text: str, share: float, seed: int = 7) -> DataFrame:
    """Each row's ``key``, ``log_importance``, ``drawn_by`` (that with its noise) and ``kept``, true for ``share`` of all rows.

    ``target`` holds the texts, under the same column name, that the selection
    should resemble.  Noise comes from a hash of the key, so a rerun draws the
    same rows.  A row without words, or any row when there is no target text,
    has importance 1 and leaves it to chance.
    """
    wanted = bucket_counts(target, text)
    weight = log_importance(spark, wanted, bucket_counts(docs, text), text) if wanted.any() else F.lit(0.0)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("id")), 11) + 0.5) / float(1 << 53)
    folder = work_dir(spark, "resample")  # scores are written once: ranking reads them twice
    docs.select(F.col(key).alias("id"), weight.alias("log_importance")).write.parquet(f"{folder}/scores")
    rows = spark.read.parquet(f"{folder}/scores").withColumn("drawn_by", F.col("log_importance") - F.log(-F.log(uniform)))
    drawn = _highest(spark, rows, "drawn_by", round(share * rows.count()), f"{folder}/drawn")
    return drawn.withColumnRenamed("id", key)
