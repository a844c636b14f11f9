"""End-to-end tests for the corpus pipeline stages, including edge-case rows and empty input."""

import os
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from shopstrata.llm.corpus import read_table
from shopstrata.runtime import materialize_to_parquet
from tests.llm.brute_force import hamming_groups, simhash, split_words


def collect_stage_results(spark, documents, data_dir: str) -> list[list]:
    results, df = [], documents
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == documents.dtypes
        df = materialize_to_parquet(stage(spark, df, data_dir))
        results.append(df.collect())
    return results


def test_each_stage_produces_expected_output(spark, sample_tables):
    documents = read_table(spark, sample_tables, "documents")
    filtered, line_deduped, doc_deduped, mixed, pieces = collect_stage_results(
        spark, documents, sample_tables
    )

    labels = dict(
        read_table(spark, sample_tables, "labels").select("doc_id", "quality").collect()
    )
    output_counts = Counter(labels.get(row.doc_id) for row in filtered)
    input_counts = Counter(labels.values())
    assert (
        output_counts[1] >= 0.99 * input_counts[1]
        and output_counts[0] <= 0.05 * input_counts[0]
    )

    lines = [
        line for row in line_deduped for line in row.text.split("\n") if line.strip()
    ]
    assert len(line_deduped) == len(filtered) and len(lines) == len(set(lines))
    assert all(row.n_chars == len(row.text) for row in line_deduped)

    groups = hamming_groups({row.doc_id: simhash(row.text) for row in line_deduped}, 2)
    assert sorted(doc_deduped) == sorted(
        row for row in line_deduped if groups[row.doc_id] == row.doc_id
    )

    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in (doc_deduped, mixed)
    )
    assert set(mixed) <= set(doc_deduped) and words_after == pytest.approx(
        1.5 * words_before, rel=0.02
    )
    first_piece_counts = Counter(piece.doc_id for piece in pieces if piece.start == 0)
    assert first_piece_counts == Counter(row.doc_id for row in mixed)


def test_all_stages_handle_edge_case_rows(spark, odd_documents, table, tmp_path):
    labels = table("doc_id bigint, quality int", [(4, 1), (5, None), (None, 0)])
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    filtered, line_deduped, doc_deduped, mixed, pieces = collect_stage_results(
        spark, odd_documents, str(tmp_path)
    )
    assert (len(filtered), len(line_deduped), len(doc_deduped)) == (11, 11, 8)
    assert sum(piece.start == 0 for piece in pieces) == len(mixed) > 0


def test_empty_input_produces_empty_output(spark, no_documents, table, tmp_path):
    no_documents.write.parquet(str(tmp_path / "documents.parquet"))
    table("doc_id bigint, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_workers_can_import_package_when_not_installed(tmp_path):
    script = f"""
import sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from shopstrata.llm.chunk_fingerprints import with_fingerprint
from shopstrata.runtime import build_session
assert with_fingerprint(build_session("local[1]").sql("SELECT 'a' AS text")).first().fingerprint
"""
    environment = os.environ | {"PYTHONPATH": ""}
    command = [sys.executable, "-c", script]
    subprocess.run(command, cwd=tmp_path, env=environment, check=True, timeout=300)
