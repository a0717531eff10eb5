"""Document table to packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame that
is written as Parquet and read again as the next stage's documents.  All but
the last return the columns of the document table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketlake.llm import jobs, language_id, line_dedup, mixing, simhash
from docketlake.session import work_dir
from docketlake.sources.tables import read_table, with_stored_place


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is told by their text; those without a letter, or coded no better than by chance, go.

    Without any document of known language none can be told, and all stay.
    """
    trees = language_id.train(read_table(spark, sf_dir, "documents"), "text", "lang", "doc_id")
    if trees is None:
        return docs
    found = docs.withColumn("_found", language_id.identify(spark, trees, "text"))
    known = (F.col("_found.language") != language_id.UNKNOWN) & (F.col("_found.bits_per_symbol") < trees.chance_bits)
    return found.where(known).drop("_found")


def cut_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that much of their source repeats."""
    return line_dedup.drop_boilerplate(spark, docs, "source", "text").select(*docs.columns)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(spark, docs, "doc_id", "text")


def order_by_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, written in the order of a mixture of their sources."""
    return mixing.mix(spark, docs, "source", "doc_id").orderBy("position").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces and their places in sequences of 1024 tokens, which keep to the stored order.

    ``position`` is the place of a sequence's first document in that order;
    sequences read by it follow the mixture.
    """
    pieces = jobs.packed(spark, with_stored_place(docs, "place"), order="place")
    return pieces.withColumn("position", F.min("place").over(Window.partitionBy("sequence_id"))).drop("place")


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", cut_boilerplate),
    ("SimHash near-dedup", keep_one_near_copy),
    ("mixing sources to target weights", order_by_mixture),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table of ``sf_dir``; results between them go to the shared folder."""
    folder = work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
