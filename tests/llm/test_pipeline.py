"""The stages from documents to packed sequences, each on what the one before kept."""

import os
from collections import Counter

import pytest

import corpus_pipeline
from docketlake.llm import simhash
from docketlake.sources.tables import read_table


@pytest.fixture(scope="module")
def stages(spark, data_root, tmp_path_factory):
    """The documents before the first stage and after each."""
    out, folder = str(tmp_path_factory.mktemp("stages")), os.path.join(data_root, "odd")
    found = [read_table(spark, folder, "documents")]
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, found[-1], folder).write.parquet(f"{out}/{i}")
        found.append(spark.read.parquet(f"{out}/{i}"))
    return found


def _ids(docs):
    return Counter(r.doc_id for r in docs.select("doc_id").collect())


def test_all_but_the_last_keep_the_columns(stages):
    assert all(x.columns == stages[0].columns for x in stages[1:5])


def test_texts_without_letters_go_and_prose_stays(stages):
    rows = stages[0].selectExpr("doc_id", "text rlike '[a-zA-Z]{2,}[ .,]' AS prose", "text rlike '\\\\p{L}' AS lettered").collect()
    kept = _ids(stages[1])
    assert not any(kept[r.doc_id] for r in rows if not r.lettered)
    prose = [kept[r.doc_id] for r in rows if r.prose]
    assert sum(prose) >= 0.95 * len(prose)


def test_line_stage_keeps_rows_and_only_takes_lines_away(stages):
    before, after = ({r.doc_id: r.text.split("\n") for r in x.collect()} for x in stages[1:3])
    assert before.keys() == after.keys()
    assert all(not Counter(after[i]) - Counter(before[i]) for i in before if after[i] != [""])
    assert any(len(after[i]) < len(before[i]) for i in before)


def test_one_document_of_each_group_stays(spark, stages):
    groups = {r.doc_id: r.component_id for r in simhash.near_duplicates(spark, stages[2], "doc_id", "text").collect()}
    assert _ids(stages[3]) == Counter(set(groups.values()))


def test_mixture_and_packing_hold_every_document(stages):
    assert _ids(stages[4]) == _ids(stages[3])
    pieces = stages[5].collect()
    assert {p.doc_id for p in pieces} == set(_ids(stages[4]))
    places = {}
    for p in pieces:
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in places.values():
        parts.sort()
        assert all(b == a + n for (a, n), (b, _) in zip(parts, parts[1:], strict=False)) and parts[0][0] == 0 and sum(parts[-1]) <= 1024


def test_sequences_follow_the_mixture(spark, stages):
    place = {}
    for number, row in enumerate(r for f in sorted(stages[4].inputFiles()) for r in spark.read.parquet(f).coalesce(1).collect()):
        place.setdefault(row.doc_id, number)
    sequences = {}
    for p in stages[5].collect():
        sequences.setdefault((p.sequence_id, p.position), []).append(place[p.doc_id])
    assert all(position == min(places) for (_, position), places in sequences.items())
    by_id = stages[4].orderBy("doc_id")
    folder = f"{os.path.dirname(stages[5].inputFiles()[0].removeprefix('file://'))}-by-id"
    by_id.write.parquet(folder)
    other = corpus_pipeline.pack_sequences(spark, spark.read.parquet(folder), "").collect()
    grouped = lambda rows: {frozenset((r.doc_id, r.piece) for r in rows if r.sequence_id == s) for s in {r.sequence_id for r in rows}}
    assert grouped(other) != grouped(stages[5].collect())


def test_no_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = read_table(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
