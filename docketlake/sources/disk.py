"""The feeds as they lie on disk: an unpacked bulk archive tree and saved page files.

Spark's own file sources skip names that start with '_' or '.', which an
archive may hold, so tasks list and read the files themselves through
``pyarrow.fs``.  A folder is listed by one task; its files are then spread over
all tasks for reading, so a folder that holds most of them is no bottleneck.
The folders must be readable from every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES = 16 << 20


def _folders(root: str, below: str = "") -> list[str]:
    """Names of the folders directly under ``root/below``, relative to the root."""
    system, base = fs.FileSystem.from_uri(root)
    found = system.get_file_info(fs.FileSelector(f"{base}/{below}".rstrip("/"), allow_not_found=True))
    return [f"{below}/{f.base_name}".lstrip("/") for f in found if f.type == fs.FileType.Directory]


def read_folders(spark: SparkSession, root: str, folders: list[str], suffix: str = ".json") -> DataFrame:
    """Files named ``*suffix`` directly in the given folders: path relative to ``root``, length, content."""
    root = root.rstrip("/")

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                found = system.get_file_info(fs.FileSelector(f"{base}/{folder}", allow_not_found=True))
                files = [f for f in found if f.type == fs.FileType.File and f.base_name.endswith(suffix)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f"{folder}/{f.base_name}" for f in files], pa.string()), pa.array([f.size for f in files], pa.int64())],
                    ["path", "length"],
                )

    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = fs.FileSystem.from_uri(root)
        for batch in batches:
            rows, size = [], 0
            for row in batch.to_pylist():
                with system.open_input_stream(f"{base}/{row['path']}") as stream:
                    row["content"] = stream.read()
                rows.append(row)
                size += len(row["content"])
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=contents)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=contents)

    contents = pa.schema([("path", pa.string()), ("length", pa.int64()), ("content", pa.binary())])
    names = spark.createDataFrame([(f,) for f in folders], "folder string")
    names = names.repartition(max(1, min(len(folders), 1000)), "folder").mapInArrow(listed, "path string, length long")
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return names.repartition(tasks, "path").mapInArrow(opened, "path string, length long, content binary")


def bulk_archive_files(spark: SparkSession, root: str) -> DataFrame:
    """Case files of an unpacked archive: those in ``json`` and in each ``vol*/json``; none gives no rows."""
    volumes = [f"{name}/json" for name in _folders(root) if name.startswith("vol")]
    return read_folders(spark, root, ["json", *volumes])


#: Where a saved page lies: its fetch run and court as folders, then number, id and time; all URL-encoded.
PAGE_PATH = r"^run=([^/]*)/court=([^/]*)/page_([0-9]+)_([0-9]+)_([^/]*)\.json\z"


def page_path(fetch_run, court, page_no, page_id, fetched_at) -> F.Column:
    """Relative path of a saved page file, from which :func:`saved_pages` reads its columns back."""
    run, slug, time = (F.url_encode(c.cast("string")) for c in (fetch_run, court, fetched_at))
    return F.format_string("run=%s/court=%s/page_%d_%d_%s.json", run, slug, page_no, page_id, time)


def saved_pages(spark: SparkSession, root: str) -> DataFrame:
    """Saved page files under ``root`` as rows of the page table; see :func:`page_path`."""
    folders = [court for run in _folders(root) for court in _folders(root, run)]

    def part(number: int) -> F.Column:
        return F.url_decode(F.regexp_extract("path", PAGE_PATH, number))

    return read_folders(spark, root, folders).where(F.col("path").rlike(PAGE_PATH)).select(
        part(4).cast("long").alias("page_id"),
        part(2).alias("court"),
        part(1).alias("fetch_run"),
        part(3).cast("int").alias("page_no"),
        part(5).cast("timestamp_ntz").alias("fetched_at"),
        F.col("content").cast("string").alias("body"),
    )
