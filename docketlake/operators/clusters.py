"""Clusters of bulk cases that are the same case stored under several files.

Two cases are linked when their ids are equal, or when their loose name keys
and decision dates are equal.  Clusters are the connected components of those
links.  Rather than emitting the pairs inside each group, every case is linked
to the first case of its id group and of its name-and-date group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketlake.functions import json as J
from docketlake.functions.text import loose_key
from docketlake.operators.components import connected_components
from docketlake.session import shared_dir


def link_keys(cases: DataFrame) -> DataFrame:
    """(path, position, key) rows: the id group and the name-and-date group of each case."""
    rec = F.col("rec")
    case_id = J.id_text(rec)
    name = J.given_text(rec, "name")
    date = J.text(J.field(rec, "decision_date"))
    name_key = loose_key(name)
    known_id = case_id.isNotNull() & (case_id != "")
    known_name = name_key.isNotNull() & (name_key != "") & date.isNotNull() & (date != "")
    keys = F.array(
        F.when(known_id, F.concat(F.lit("id:"), case_id)),
        F.when(known_name, F.concat(F.lit("nd:"), F.to_json(F.array(name_key, date)))),
    )
    return cases.select("path", "position", F.explode(F.array_compact(keys)).alias("key"))


def duplicate_case_clusters(spark: SparkSession, cases: DataFrame) -> DataFrame:
    """Cases in clusters of two or more, with the cluster's smallest (path, position) and its size."""
    shared_dir(spark)
    keys = link_keys(cases).select(F.struct("path", "position").alias("a"), "key").checkpoint()
    first = keys.groupBy("key").agg(F.min("a").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").select("key", "b")
    moved = connected_components(spark, keys.join(first, "key").select("a", "b"))
    labels = moved.unionByName(moved.select(F.col("component").alias("node"), "component").distinct())
    sized = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sized, "component").select(
        F.col("node.path").alias("path"),
        F.col("node.position").alias("position"),
        F.col("component.path").alias("cluster_path"),
        F.col("component.position").alias("cluster_position"),
        "cluster_size",
    )
