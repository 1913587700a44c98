"""End-to-end tests of the corpus pipeline on edge-case and empty inputs."""

import pyarrow.parquet as pq

from corpus_pipeline import STAGES, run
from ledgerlight.llm.corpus import read_table
from ledgerlight.storage.scratch import materialize
from tests.llm.corpora import documents, make_edge_case_documents, stored


def test_all_stages_handle_edge_case_documents(spark, sample_folder):
    duplicates = [
        (None, text, None) for (text,) in stored(sample_folder, "documents", "text")[:5]
    ] * 2
    docs = documents(spark, make_edge_case_documents() + duplicates)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sample_folder))
    pieces = docs.select("doc_id", "start", "ids_crc32").collect()
    assert len(pieces) == len(set(pieces)) > 0


def test_empty_tables(spark, sample_folder, tmp_path):
    for name in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        pq.write_table(
            pq.read_schema(f"{sample_folder}/{name}").empty_table(), tmp_path / name
        )
    assert run(spark, str(tmp_path)).collect() == []
