"""The operators applied to whole tables of a folder, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.llm import language_id, line_dedup, main_text, mixing, ngram_model, packing, quality, simhash, toxicity, vector_dedup, vector_search
from docketlake.session import work_dir
from docketlake.sources.tables import read_table

#: Documents of one fold are held out from learning languages and toxicity, and of one from the language model.
LANGUAGE_FOLDS, TOXICITY_FOLDS, MODEL_FOLDS = 5, 5, 7
SEQUENCE_TOKENS, END_TOKEN = 1024, 2


def _fold(key: str, folds: int):
    return F.crc32(F.col(key).cast("string")) % folds


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold("doc_id", LANGUAGE_FOLDS) == 0
    trees = language_id.train(docs.where(~held_out), "text", "lang", "doc_id")
    return docs.select("doc_id", held_out.alias("held_out"), language_id.identify(spark, trees, "text").alias("found")).select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.bits_per_symbol"
    )


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its source's boilerplate lines, and how many were cut."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return line_dedup.drop_boilerplate(spark, docs, "source", "text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(spark, read_table(spark, data_dir, "documents"), "doc_id", "text")
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mixture of the sources, small sources lifted."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix(spark, docs, "source", "doc_id")


def packed(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None, order: str | None = None) -> DataFrame:
    """The documents' pieces in sequences of 1024 tokens, each with a checksum of its token ids.

    The vocabulary files lie in ``tokenizer_dir``, by default the folder that
    the environment variable TOKENIZER_DIR names.  With ``order``, a column of
    whole numbers from 0, documents fill the sequences in that order.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks = packing.read_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    special = packing.read_special(f"{folder}/byte_bpe_50k.json")
    docs = docs.select(F.struct("doc_id", *([order] if order else [])).alias("document"), "text")
    pieces = packing.token_pieces(spark, docs, "document", "text", ranks, special, END_TOKEN, SEQUENCE_TOKENS)
    path = f"{work_dir(spark, 'packing')}/pieces"
    pieces.select("document.*", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).write.parquet(path)
    return packing.place(spark, spark.read.parquet(path), ["doc_id", "piece"], SEQUENCE_TOKENS, order)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed(spark, read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others, components in whole 256ths."""
    vectors = read_table(spark, data_dir, "embeddings").where(vector_search.usable("embedding"))
    whole = vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("parts"))
    found = vector_search.top_k(whole, whole.where(F.col("vec_id") % 50 == 0), "vec_id", "parts", 5)
    return found.withColumnRenamed("near_id", "vec_id")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return vector_dedup.near_duplicates(spark, read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")


def resampled_documents(spark: SparkSession, data_dir: str, examples: int = 100_000) -> DataFrame:
    """Documents drawn by how much they read like those labelled good; as large a share as these are of the labelled.

    About ``examples`` of the good ones, at most, say what to resemble.
    """
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    good, known = labels.agg(F.count_if(F.col("quality") == 1), F.count(F.lit(1))).first()
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(1.0, examples / max(good, 1)) * (1 << 30)) + 1
    ids = labels.where((F.col("quality") == 1) & chosen).select("doc_id")
    target = docs.join(F.broadcast(ids), "doc_id", "left_semi")
    return quality.resample(spark, docs, target, "doc_id", "text", good / max(known, 1))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of all documents; those of one fold in seven are held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _fold("doc_id", MODEL_FOLDS) == 2
    return ngram_model.score(spark, docs, docs.where(~held_out), "doc_id", "text").withColumn("held_out", held_out)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length."""
    pages = read_table(spark, data_dir, "pages")
    trees = main_text.train(pages, "html", "page_id")
    texts = pages.select("page_id", "url", main_text.main_text(spark, trees, "html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labelled documents outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold("doc_id", TOXICITY_FOLDS) == 0
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    weights = toxicity.train(docs.join(labels.where(~held_out), "doc_id"), "text", "toxic", "doc_id")
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(spark, weights, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
