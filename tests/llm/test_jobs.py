"""Every job runs over whole tables, empty ones too."""

import os

import pytest

from docketlake.llm import jobs
from docketlake.sources.tables import read_table

JOBS = {
    jobs.mixed_documents: "documents", jobs.resampled_documents: "documents", jobs.near_duplicate_documents: "documents",
    jobs.nearest_vectors: None, jobs.near_duplicate_vectors: "embeddings", jobs.scored_documents: "documents",
    jobs.boilerplate_free_documents: "documents", jobs.packed_documents: None, jobs.page_texts: "pages",
    jobs.document_languages: "documents", jobs.toxic_documents: "documents",
}


@pytest.fixture(scope="module")
def empty_dir(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "embeddings", "pages", "labels", "conversations"):
        read_table(spark, os.path.join(data_root, "sf0.001"), name).limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_languages_and_toxicity_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = {r.doc_id: r for r in read_table(spark, folder, "documents").collect()}
    labels = {r.doc_id: r.toxic for r in read_table(spark, folder, "labels").collect()}
    told = jobs.document_languages(spark, folder).collect()
    assert len(told) == len(docs)
    known = [r.lang_pred == docs[r.doc_id].lang for r in told if r.held_out and docs[r.doc_id].lang and r.lang_pred != "und"]
    assert sum(known) >= 0.95 * len(known) > 0
    scored = jobs.toxic_documents(spark, folder).collect()
    assert len(scored) == len(docs) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)
    right = [r.predicted == labels[r.doc_id] for r in scored if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(right) >= 0.9 * len(right) > 0
