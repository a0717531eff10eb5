"""Data-quality measures of the unified table.

Each measure over all columns is a single aggregate pass that computes every
column's count at once and then unpivots the one result row, instead of one
pass per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docketlake.functions import dates as D
from docketlake.functions.rounding import ratio_half_even
from docketlake.schema import REQUIRED_COLUMNS, STRING_COLUMNS, UNIFIED_COLUMNS


def _present(df: DataFrame) -> list[str]:
    return [c for c in UNIFIED_COLUMNS if c in df.columns]


def _is_blank(df: DataFrame, column: str):
    c = F.col(column)
    if column in STRING_COLUMNS:
        return c.isNull() | (c == "")
    return c.isNull()


def validate_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """valid, missing_required_cols and row_count; a report that never blocks a write."""
    missing = [c for c in REQUIRED_COLUMNS if c not in df.columns]
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(not missing).alias("valid"),
        F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_required_cols"),
        "row_count",
    )


def _unpivot(row: DataFrame, columns: list[str], prefix: str, value: str) -> DataFrame:
    if not columns:
        return row.select(F.lit(None).cast("string").alias("field"), F.lit(None).alias(value)).where("false")
    return row.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"{prefix}{c}").alias(value)) for c in columns])
        ).alias("_e")
    ).select("_e.*")


def null_rates(df: DataFrame) -> DataFrame:
    """Fraction of NULLs per unified column present; NULL on an empty table."""
    cols = _present(df)
    row = df.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in cols]
    ).select(*[F.try_divide(F.col(f"n_{c}").cast("double"), F.col("_n")).alias(f"r_{c}") for c in cols])
    return _unpivot(row, cols, "r_", "null_rate").select("field", F.col("null_rate").cast("double"))


def completeness(df: DataFrame) -> DataFrame:
    """Per column: total, complete and blank rows, percent complete; least complete first."""
    cols = _present(df)
    row = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(_is_blank(df, c)).alias(f"b_{c}") for c in cols])
    entries = row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("field"),
                        F.lit(i).alias("_pos"),
                        F.col("_n").alias("total_records"),
                        F.col(f"b_{c}").alias("null_count"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("_e")
    ).select("_e.*")
    complete = F.col("total_records") - F.col("null_count")
    return entries.select(
        "field",
        "total_records",
        complete.alias("complete_count"),
        "null_count",
        F.coalesce(ratio_half_even(complete * 100, F.col("total_records"), 2), F.lit(0.0)).alias("completeness_pct"),
        "_pos",
    ).orderBy("completeness_pct", "_pos").drop("_pos")


def completeness_by_source(df: DataFrame) -> DataFrame:
    """Completeness of each unified column per non-NULL source."""
    cols = list(UNIFIED_COLUMNS)
    grouped = df.where(F.col("source").isNotNull()).groupBy("source").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(_is_blank(df, c)).alias(f"b_{c}") for c in cols]
    )
    entries = grouped.select(
        "source",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("field"), F.lit(i).alias("_pos"), F.col(f"b_{c}").alias("null_count"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("_e"),
        F.col("_n").alias("total_records"),
    ).select("source", "_e.*", "total_records")
    complete = F.col("total_records") - F.col("null_count")
    return entries.select(
        "source",
        "field",
        "total_records",
        complete.alias("complete_count"),
        "null_count",
        ratio_half_even(complete * 100, F.col("total_records"), 2).alias("completeness_pct"),
        "_pos",
    ).orderBy("source", "_pos").drop("_pos")


def basic_summary(df: DataFrame) -> DataFrame:
    """(metric, key, value) rows: total, per source, per jurisdiction, year range, distinct courts.

    The rows are read once, down to one per source, jurisdiction and court;
    each of these then counts towards the total, its source and its
    jurisdiction.  An empty table still reports no records and no courts.
    """
    present = {c: F.col(c) if c in df.columns else F.lit(None).cast("string") for c in ("source", "jurisdiction", "court")}
    year = F.col("year").try_cast("bigint") if "year" in df.columns else F.lit(None).cast("bigint")
    few = df.groupBy(*(c.alias(name) for name, c in present.items())).agg(
        F.count(F.lit(1)).alias("n"), F.min(year).alias("first"), F.max(year).alias("last")
    )
    nothing = df.sparkSession.range(1).select(*(F.lit(None).cast(t).alias(c) for c, t in few.dtypes))
    parts = F.array(*(F.struct(F.lit(m).alias("part"), k.alias("key")) for m, k in (
        ("total", F.lit(None).cast("string")), ("source", F.col("source")), ("jurisdiction", F.col("jurisdiction"))
    )))
    counted = few.unionByName(nothing).select("court", "n", "first", "last", F.inline(parts)).groupBy("part", "key").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.min("first").alias("first"), F.max("last").alias("last"), F.countDistinct("court").alias("courts")
    )
    totals = [("total_records", "n"), ("year_min", "first"), ("year_max", "last")] + [("courts_represented", "courts")] * ("court" in df.columns)
    whole = F.array(*(F.struct(F.lit(m).alias("metric"), F.col(c).alias("value")) for m, c in totals))
    own = F.array(F.struct(F.col("part").alias("metric"), F.when(F.col("key").isNotNull(), F.col("n")).alias("value")))
    return counted.select("key", F.inline(F.when(F.col("part") == "total", whole).otherwise(own))).select("metric", "key", "value").where(
        F.col("value").isNotNull()
    )


def year_month_extract(df: DataFrame) -> DataFrame:
    """Year and month of each distinct filing_date (NULL included as one row)."""
    distinct = df.select("filing_date").distinct()
    y, m = D.year_month(F.col("filing_date"), unparsed=None)
    return distinct.select("filing_date", y.alias("year"), m.alias("month"))


def date_quality_audit(df: DataFrame) -> DataFrame:
    """Filing dates by written form per source, with year and month anomalies."""
    month = F.col("month")
    return df.groupBy("source", D.date_form(F.col("filing_date")).alias("form")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("year") == 0).alias("zero_year"),
        F.count_if(F.col("year").isNull()).alias("null_year"),
        F.count_if(month.isNotNull() & (month != 0) & ~month.between(1, 12)).alias("month_out_of_range"),
    )


PREVIEW_ORDER = (
    "source",
    "year",
    "month",
    "case_id",
    "court",
    "jurisdiction",
    "filing_date",
    "decision_date",
    "case_name",
    "document_count",
)


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first n rows by source, year, month, case_id and the other columns, NULLs first."""
    first = df.orderBy(*[F.asc_nulls_first(c) for c in PREVIEW_ORDER]).limit(n)
    w = Window.orderBy(*[F.asc_nulls_first(c) for c in PREVIEW_ORDER])
    return first.select(F.row_number().over(w).cast("int").alias("seq"), *UNIFIED_COLUMNS).orderBy("seq")
