"""Types of cases, told from their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketlake.operators.reports import decade, valid_years
from docketlake.schema import UNIFIED_COLUMNS

#: Words between the parties of an adversary case.
VERSUS = ("v", "vs", "versus")
#: First words of names of a matter without an opponent.
MATTERS = (("in", "re"), ("in", "the", "matter", "of"), ("ex", "parte"), ("estate", "of"))


def case_type(name: Column) -> Column:
    """The first that fits: unnamed (no words), adversary, matter, other; case and punctuation don't matter."""
    words = F.transform(F.regexp_extract_all(name, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0)), lambda w: F.lower(w))
    inner = F.slice(words, F.lit(2), F.greatest(F.size(words) - 2, F.lit(0)))
    begins = [F.slice(words, 1, len(m)) == F.array(*map(F.lit, m)) for m in MATTERS]
    matter = begins[0] | begins[1] | begins[2] | begins[3]
    return (
        F.when(F.coalesce(F.size(words), F.lit(0)) <= 0, "unnamed")
        .when(F.arrays_overlap(inner, F.array(*map(F.lit, VERSUS))), "adversary")
        .when(matter, "matter")
        .otherwise("other")
    )


def case_type_volume(rows: DataFrame) -> DataFrame:
    """Cases, documents and share of all cases per jurisdiction, decade and type; rows repeated by reruns count once."""
    once = valid_years(rows.select(*UNIFIED_COLUMNS)).distinct()
    group = ["jurisdiction", decade(F.col("year")).cast("int").alias("decade")]
    counted = once.groupBy(*group, case_type(F.col("case_name")).alias("case_type")).agg(
        F.count(F.lit(1)).alias("cases"), F.sum("document_count").cast("bigint").alias("documents")
    )
    every = counted.groupBy(F.col("jurisdiction").alias("_j"), F.col("decade").alias("_d")).agg(F.sum("cases").alias("_all"))
    same = F.col("jurisdiction").eqNullSafe(F.col("_j")) & (F.col("decade") == F.col("_d"))
    share = (F.col("cases") / F.col("_all")).alias("share")
    return counted.join(every, same).select("jurisdiction", "decade", "case_type", "cases", "documents", share)
