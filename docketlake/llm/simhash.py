"""Near-duplicate documents by SimHash with pigeonring filtering.

A document's 64-bit fingerprint has each bit that is set in over half of its
shingles' hashes.  Two documents are linked when their fingerprints differ in
at most two bits.  Instead of comparing pairs, the bits are laid on a ring of
five segments.  With two differences in all, a budget of 2/5 per segment, some
segment starts a chain whose running sum of differences stays within the
budget all along: none in the first two segments, at most one in the first
four, so a third of these four is equal too.  Fingerprints that share no such
three segments with another one are pruned.

The rest pass the full check through the fingerprints one bit away: two
fingerprints differ in at most two bits exactly if some value lies within one
bit of both.  At most 65 fingerprints are near one value, so no group is large
and the links stay in proportion to the fingerprints, however many documents
are copies of one another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.operators.components import connected_components
from docketlake.session import work_dir

HASH_SEED = 42
#: Most differing bits between linked fingerprints; the chains of three segments below are those of this budget.
MAX_DISTANCE = 2
SEGMENT_ENDS = (13, 26, 39, 52, 64)
_SLICE = 1 << 16


def text_fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the text's word shingles; a text of fewer words is one shingle, one without words has 0."""
    words = text.lower().split()  # bytes: lower-cases A-Z and splits on ASCII white space only
    if not words:
        return 0
    if len(words) <= shingle:
        hashes = [xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)]
    else:
        parts = zip(*(words[i:] for i in range(shingle)), strict=False)
        hashes = [xxhash.xxh64_intdigest(b" ".join(p), HASH_SEED) for p in parts]
    codes = np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(codes[i : i + _SLICE], axis=1).sum(0, dtype=np.int64) for i in range(0, len(codes), _SLICE))
    return int(np.packbits(2 * ones > len(codes)).view("<u8")[0])


def fingerprint(text: str, shingle: int):
    """The text column's fingerprints as a column of signed 64-bit integers; null counts as empty."""

    @F.arrow_udf("long")
    def of_texts(column: pa.Array) -> pa.Array:
        found = np.fromiter((text_fingerprint(t.as_py() or b"", shingle) for t in column.cast(pa.binary())), np.uint64, len(column))
        return pa.array(found.view(np.int64))

    return of_texts.asNondeterministic()(F.col(text))


def _chain_masks() -> list[int]:
    """Masks of the segments that a chain from each start has equal: two, and either of the next two."""
    starts = (0, *SEGMENT_ENDS[:-1])
    segment = [(1 << high) - (1 << low) for low, high in zip(starts, SEGMENT_ENDS, strict=True)]
    masks = [segment[i] | segment[(i + 1) % 5] | segment[(i + more) % 5] for i in range(5) for more in (2, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``fp`` wherever two differ in at most two bits.

    Each link is a true one; fingerprints near the same value are linked through its smallest neighbour.
    """
    chains = F.array(*(F.struct(F.lit(i).alias("chain"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(_chain_masks())))
    keyed = prints.select("fp", F.explode(chains).alias("k")).select("fp", "k.chain", "k.bits")
    shared = keyed.groupBy("chain", "bits").agg(F.min("fp").alias("x"), F.max("fp").alias("y")).where("x != y").select("chain", "bits")
    close = keyed.join(shared, ["chain", "bits"], "left_semi").select("fp").distinct()
    one_bit = [1 << b if b < 63 else -(1 << 63) for b in range(64)]
    around = F.array(F.col("fp"), *(F.col("fp").bitwiseXOR(F.lit(b)) for b in one_bit))
    near = close.select("fp", F.explode(around).alias("value")).groupBy("value").agg(F.collect_set("fp").alias("fps"))
    met = near.where(F.size("fps") > 1).select(F.array_min("fps").alias("a"), F.explode("fps").alias("b"))
    return met.where("a != b").distinct()


def _grouped(spark: SparkSession, docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """Per row ``id``, ``digest`` (of the text), ``fp``, ``root`` (the same for a whole group) and ``component_id``."""
    path = f"{work_dir(spark, 'simhash')}/fingerprints"
    docs.select(F.col(key).alias("id"), F.xxhash64(text).alias("digest"), fingerprint(text, shingle).alias("fp")).write.parquet(path)
    marked = spark.read.parquet(path)
    prints = marked.groupBy("fp").agg(F.min("id").alias("least"))
    group = connected_components(spark, near_links(prints)).select(F.col("node").alias("fp"), "component")
    rooted = prints.join(group, "fp", "left").withColumn("root", F.coalesce("component", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("fp", "root", "component_id"), "fp")


def near_duplicates(spark: SparkSession, docs: DataFrame, key: str, text: str, shingle: int = 3) -> DataFrame:
    """Each row's ``key``, its ``fingerprint`` and ``component_id``, the smallest key reachable over links.

    Documents without words have fingerprint 0 and link like any other.
    Repeated rows come back as often as they are there.  Null keys are passed
    over for ``component_id``, which is null if a group has no other.
    """
    return _grouped(spark, docs, key, text, shingle).select(F.col("id").alias(key), F.col("fp").alias("fingerprint"), "component_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, key: str, text: str, shingle: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that of the smallest key, null keys last.

    Different texts under one key are judged each on its own, so none is lost
    for sharing its key; of equal texts under one key one row stays.
    """
    rows = _grouped(spark, docs, key, text, shingle)
    first = rows.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "digest")).alias("first"))
    kept = first.select(F.struct("first.id", "first.digest").alias("kept"))
    # as a struct, a null key equals another
    named = docs.select(F.struct("*").alias("row"), F.struct(F.col(key).alias("id"), F.xxhash64(text).alias("digest")).alias("own"))
    return named.join(kept, F.col("own") == F.col("kept"), "left_semi").dropDuplicates(["own"]).select("row.*")
