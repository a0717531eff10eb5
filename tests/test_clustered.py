"""The layout by court and decision date keeps every row and lets lookups skip most files."""

from __future__ import annotations

import os
import re
from collections import Counter

import pyarrow.dataset as ds
import pytest

import brute
from docketlake.plans import storage
from docketlake.schema import UNIFIED_SCHEMA
from docketlake.sinks.clustered import lookups, write_clustered


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_lookups_skip_most_files(spark, data_root, scratch_dir, part):
    folder = os.path.join(data_root, part)
    got = storage.clustered_dataset(spark, folder, scratch_dir).collect()
    rows = [tuple(r.values()) for r in brute.rows(folder, "case_metadata")]
    files = [ds.dataset(f).to_table().to_pylist() for f in ds.dataset(f"{scratch_dir}/dataset").files]
    assert len(files) == 64 and Counter(tuple(r.values()) for f in files for r in f) == Counter(rows)
    digits = lambda d: re.match("[0-9]{4}", d or "")
    kinds = {"court": lambda r: r["court"], "decision_year": lambda r: digits(r["decision_date"]) and digits(r["decision_date"])[0]}
    expected = Counter((k, f(r)) for k, f in kinds.items() for part in files for r in part if f(r) is not None)
    assert {(r.kind, r.value): r.row_count for r in got} == expected
    for kind, f in kinds.items():
        reads = {r.value: r.files_read for r in got if r.kind == kind}
        holding = Counter(v for part in files for v in {f(r) for r in part})
        assert all(reads[v] >= holding[v] for v in reads)
        assert len(reads) >= 20 and sum(reads.values()) / len(reads) <= 64 / 3


def test_few_rows_and_one_court(spark, scratch_dir):
    row = lambda i, date: (str(i), "c", "state", None, date, "n", 1, "cap", 1850, 1)
    for n, name in ((0, "none"), (3, "few"), (500, "many")):
        df = spark.createDataFrame([row(i, f"{1850 + i % 40}") for i in range(n)], UNIFIED_SCHEMA)
        write_clustered(spark, df, f"{scratch_dir}/{name}", 16)
        assert storage.parquet_scan(spark, f"{scratch_dir}/{name}").count() == n
        assert sum(r.row_count for r in lookups(spark, f"{scratch_dir}/{name}").collect() if r.kind == "court") == n
