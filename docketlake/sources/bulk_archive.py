"""Files of the bulk case archive.

The archive is a tree of JSON files: ``json/<name>.json`` at the top and
``vol<N>/json/<name>.json`` per volume, beside metadata and HTML files that are
not cases.  A case file holds one case, an array of cases, or an object whose
``cases`` key holds the array.  Each file arrives as one row with its bytes
(``path``, ``length``, ``content``), as Spark's ``binaryFile`` source gives it.

A file is one unsplittable value, so the work is spread over files: every
operator here is a narrow per-file step, and only the folder-level summaries
shuffle (on the folder, after a map-side partial aggregate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketlake.functions import json as J

# Case files: json/NAME.json at the top level or DIR/json/NAME.json for a DIR starting with "vol".
CASE_FILE_PATTERN = r"^(json|vol[^/]*/json)/[^/]*\.json\z"


def case_files(files: DataFrame) -> DataFrame:
    """Case files with their folder, file name, length, text and readability.

    ``readable`` means non-empty, valid UTF-8 and parseable JSON.  ``doc`` is
    the parsed document (NULL when not readable).
    """
    path = F.col("path")
    text = F.col("content").cast("string")
    doc = J.parse(text)
    valid_utf8 = F.is_valid_utf8(text)
    non_empty = F.octet_length(F.col("content")) > 0
    readable = F.coalesce(non_empty & valid_utf8 & doc.isNotNull(), F.lit(False))
    return (
        files.where(path.rlike(CASE_FILE_PATTERN))
        .select(
            "path",
            F.regexp_extract(path, r"^([^/]*)/", 1).alias("folder"),
            F.regexp_extract(path, r"([^/]*)$", 1).alias("file_name"),
            "length",
            non_empty.alias("non_empty"),
            valid_utf8.alias("valid_utf8"),
            F.when(readable, doc).alias("doc"),
        )
        .withColumn("readable", F.col("doc").isNotNull())
    )


def bulk_json_scan(files: DataFrame) -> DataFrame:
    """The case files of the archive: path, folder, file_name, length, readable."""
    return case_files(files).select("path", "folder", "file_name", "length", "readable")


def _case_array(doc):
    """The array a document's cases come from, or NULL when it yields none."""
    obj = J.as_object(doc)
    return (
        F.when(J.as_array(doc).isNotNull(), J.as_array(doc))
        .when(obj.isNotNull() & J.has_key(doc, "cases"), J.as_array(J.field(doc, "cases")))
        .when(obj.isNotNull(), F.array(doc))
    )


def bulk_outcomes(files: DataFrame) -> DataFrame:
    """Everything the case files yield, read once: cases, and what is rejected with a ``reason``.

    A file is rejected whole (no position) when it is empty, not valid UTF-8,
    not JSON, or has a ``cases`` value that is not an array; an element of an
    array of cases that is not an object is rejected alone.  Cases have a
    VARIANT record ``rec`` and no reason.  No filter is placed before the
    explode, because the optimizer would push it below the projection and parse
    every document again.
    """
    doc = F.col("doc")

    def whole(reason: str):
        return F.array(
            F.struct(F.lit(None).cast("int").alias("position"), F.lit(reason).alias("reason"), F.lit(None).cast("variant").alias("rec"))
        )

    def element(rec, position):
        reason = F.when(~J.is_object(rec), F.concat(F.lit("element is not an object: "), J.kind(rec)))
        return F.struct(position.cast("int").alias("position"), reason.alias("reason"), rec.alias("rec"))

    outcomes = (
        F.when(~F.col("non_empty"), whole("empty file"))
        .when(~F.col("valid_utf8"), whole("invalid UTF-8"))
        .when(doc.isNull(), whole("not parseable as JSON"))
        .when(
            J.is_object(doc) & J.has_key(doc, "cases") & J.as_array(J.field(doc, "cases")).isNull(),
            whole("cases is not an array"),
        )
        .otherwise(F.transform(_case_array(doc), element))
    )
    return case_files(files).select("path", "folder", "file_name", F.explode(outcomes).alias("_o")).select(
        "path", "folder", "file_name", "_o.position", "_o.reason", "_o.rec"
    )


def bulk_cases(files: DataFrame) -> DataFrame:
    """One row per case (a JSON object) with its VARIANT record ``rec``."""
    return bulk_outcomes(files).where(F.col("reason").isNull()).drop("reason")


def bulk_shape_flatten(files: DataFrame) -> DataFrame:
    """One row per case: path, position, case_id (id as text), record (JSON text)."""
    rec = F.col("rec")
    return bulk_cases(files).select(
        "path", "position", J.id_text(rec).alias("case_id"), J.canonical(rec).alias("record")
    )


def bulk_skip_malformed(files: DataFrame) -> DataFrame:
    """Rejected case files and elements with a reason; see :func:`bulk_outcomes`."""
    return bulk_outcomes(files).where(F.col("reason").isNotNull()).select("path", "position", "reason")


def _first_per_group(df: DataFrame, group: str, order: list, n: int) -> DataFrame:
    """The first n rows per group; Spark limits each group before the shuffle."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")


def bulk_file_inventory(files: DataFrame, sample_size: int = 10) -> DataFrame:
    """Per folder holding case files: file_count, the smallest paths, status 'ready'.

    With no case files at all, one row (NULL, 0, [], 'missing').
    """
    scanned = case_files(files).select("folder", "path")
    counts = scanned.groupBy("folder").agg(F.count(F.lit(1)).alias("file_count"))
    samples = (
        _first_per_group(scanned, "folder", [F.col("path")], sample_size)
        .groupBy("folder")
        .agg(F.sort_array(F.collect_list("path")).alias("sample_paths"))
    )
    ready = counts.join(samples, "folder").select(
        "folder", "file_count", "sample_paths", F.lit("ready").alias("status")
    )
    missing = (
        scanned.agg(F.count(F.lit(1)).alias("n"))
        .where("n = 0")
        .select(
            F.lit(None).cast("string").alias("folder"),
            F.lit(0).cast("bigint").alias("file_count"),
            F.array().cast("array<string>").alias("sample_paths"),
            F.lit("missing").alias("status"),
        )
    )
    return ready.unionByName(missing)


def file_order(df: DataFrame) -> list:
    """Archive order: top-level json first, then volumes by name as text, then file name, then position."""
    return [
        F.when(F.col("folder") == "json", F.lit(0)).otherwise(F.lit(1)),
        F.col("folder"),
        F.col("file_name"),
        F.col("position"),
    ]


def bulk_limit(files: DataFrame, n: int = 1000) -> DataFrame:
    """The first n cases in archive order (n = 0: all), numbered by seq from 1.

    With a limit, Spark keeps only the first n per partition before one small
    final sort.  Without one, each case's number is its file's offset (a
    running sum of case counts over the ordered files) plus its rank in the
    file, so no step ever orders all cases in one task.
    """
    cases = bulk_cases(files).select(
        "path", "folder", "file_name", "position", J.id_text(F.col("rec")).alias("case_id")
    )
    if n and n > 0:
        first = cases.orderBy(*file_order(cases)).limit(n)
        w = Window.orderBy(*file_order(first))
        return first.select(
            F.row_number().over(w).cast("bigint").alias("seq"), "path", "position", "case_id"
        )
    per_file = cases.groupBy("folder", "file_name", "path").agg(F.count(F.lit(1)).alias("n_cases"))
    folder_rank = F.when(F.col("folder") == "json", F.lit(0)).otherwise(F.lit(1))
    in_folder = per_file.withColumn(
        "before_in_folder",
        F.coalesce(
            F.sum("n_cases").over(
                Window.partitionBy("folder").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    folders = per_file.groupBy("folder").agg(F.sum("n_cases").alias("folder_cases"))
    folder_offsets = folders.withColumn(
        "before_folder",
        F.coalesce(
            F.sum("folder_cases").over(
                Window.orderBy(folder_rank, F.col("folder")).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("folder", "before_folder")
    offsets = in_folder.join(folder_offsets, "folder").select(
        "path", (F.col("before_folder") + F.col("before_in_folder")).alias("offset")
    )
    in_file = F.row_number().over(Window.partitionBy("path").orderBy("position"))
    return (
        cases.join(offsets, "path")
        .select((F.col("offset") + in_file).cast("bigint").alias("seq"), "path", "position", "case_id")
    )


def bulk_volume_stats(files: DataFrame) -> DataFrame:
    """Per folder: files, readable and rejected files, cases, distinct case ids and bytes."""
    scanned = case_files(files)
    file_stats = scanned.groupBy("folder").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("readable")).alias("readable_files"),
        F.sum("length").alias("bytes"),
    )
    cases = bulk_cases(files).select("folder", J.id_text(F.col("rec")).alias("case_id"))
    case_stats = cases.groupBy("folder").agg(
        F.count(F.lit(1)).alias("cases"), F.countDistinct("case_id").alias("distinct_case_ids")
    )
    return file_stats.join(case_stats, "folder", "left").select(
        "folder",
        "files",
        "readable_files",
        (F.col("files") - F.col("readable_files")).alias("rejected_files"),
        F.coalesce("cases", F.lit(0)).cast("bigint").alias("cases"),
        F.coalesce("distinct_case_ids", F.lit(0)).cast("bigint").alias("distinct_case_ids"),
        F.col("bytes").cast("bigint").alias("bytes"),
    )
