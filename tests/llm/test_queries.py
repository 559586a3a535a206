"""Tests for the built-in corpus queries and the pipeline on sample, synthetic and empty tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from skipcast.llm import queries, queries_sql
from skipcast.queries.dataset import path
from skipcast.runtime.storage import stage
from tests.llm.support import (
    to_sorted_tuples,
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import (
    force_large_data_strategies,
    assert_same_table,
    get_physical_plan,
    run_sql,
)

TABLES = (
    queries.BENCHMARK,
    queries.DOCUMENTS,
    queries.EMBEDDINGS,
    queries.LABELS,
    queries.PAGES,
)
SQL_ONLY_QUERIES = (
    queries.document_licenses,
    queries.benchmark_contamination,
    queries.document_shards,
    queries.deduplicated_lines,
)
PYTHON_QUERIES = (
    queries.embedding_near_duplicates,
    queries.archived_pages,
    queries.deduplicated_substrings,
    queries.packed_pieces,
    queries.toxicity_scores,
    queries.simhash_near_duplicates,
    corpus_pipeline.run,
)


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory, tiny_folder) -> str:
    folder = str(tmp_path_factory.mktemp("empty-corpus"))
    for name in TABLES:
        pq.write_table(
            pq.read_table(path(tiny_folder, name)).slice(0, 0), path(folder, name)
        )
    return folder


@pytest.fixture(scope="module")
def skewed_corpus(tmp_path_factory, tiny_folder) -> str:
    """Write tables in which a third of the rows duplicate the first row under new IDs."""
    folder = str(tmp_path_factory.mktemp("skewed-corpus"))
    for name in (queries.DOCUMENTS, queries.EMBEDDINGS, queries.PAGES):
        arrow_table = pq.read_table(path(tiny_folder, name))
        arrow_table = arrow_table.take(
            [*range(len(arrow_table)), *[0] * (len(arrow_table) // 2)]
        )
        ids = pa.array(range(len(arrow_table)))
        pq.write_table(
            arrow_table.set_column(0, arrow_table.schema.names[0], ids),
            path(folder, name),
        )
    return folder


@pytest.mark.parametrize(
    "query", SQL_ONLY_QUERIES + PYTHON_QUERIES, ids=lambda query: query.__name__
)
def test_empty_tables_return_empty_results(spark, empty_corpus, query):
    result_df = query(spark, empty_corpus)
    assert result_df.collect() == []
    if query in SQL_ONLY_QUERIES:
        assert "Python" not in get_physical_plan(
            result_df
        ) and "Arrow" not in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "query",
    [
        queries.embedding_near_duplicates,
        queries.archived_pages,
        queries.deduplicated_substrings,
        queries.simhash_near_duplicates,
    ],
    ids=lambda query: query.__name__,
)
def test_salted_shuffle_results_match_broadcast_results(spark, skewed_corpus, query):
    expected = query(spark, skewed_corpus).toArrow()
    with force_large_data_strategies(spark, group_rows=16):
        assert_same_table(query(spark, skewed_corpus), expected)


def test_embedding_components_match_sql(spark, tiny_folder, tmp_path):
    embeddings = pq.read_table(path(tiny_folder, queries.EMBEDDINGS))
    noise = np.random.default_rng(14).normal(
        scale=0.02, size=(90, len(embeddings["embedding"][0]))
    )
    noisy_copies = [
        row | {"vec_id": 10**6 + i, "embedding": (row["embedding"] + noise[i]).tolist()}
        for i, row in enumerate(3 * embeddings.slice(0, 30).to_pylist())
    ]
    embeddings = pa.concat_tables(
        [embeddings, pa.Table.from_pylist(noisy_copies, embeddings.schema)]
    )
    pq.write_table(embeddings, path(str(tmp_path), queries.EMBEDDINGS))
    expected = run_sql(
        queries_sql.COSINE_COMPONENTS_SQL, tiny_folder, embeddings=embeddings
    )
    assert_same_table(queries.embedding_near_duplicates(spark, str(tmp_path)), expected)


def test_archived_pages_match_sql(spark, tiny_folder, tmp_path):
    pages = pq.read_table(path(tiny_folder, queries.PAGES))
    pages = pa.concat_tables([pages, pages.slice(0, 10), pages.slice(5, 10)])
    pages = pages.set_column(0, "page_id", pa.array(range(len(pages))))
    pq.write_table(pages, path(str(tmp_path), queries.PAGES))
    expected = run_sql(queries_sql.ARCHIVE_INVENTORY_SQL, tiny_folder, pages=pages)
    assert_same_table(queries.archived_pages(spark, str(tmp_path)), expected)


def test_contamination_matches_substring_search(spark, sample_folder):
    items = pq.read_table(path(sample_folder, queries.BENCHMARK)).to_pylist()
    expected = {
        doc["doc_id"]: [
            item["item_id"] for item in items if item["text"] in doc["text"]
        ]
        for doc in pq.read_table(path(sample_folder, queries.DOCUMENTS)).to_pylist()
    }
    result_df = queries.benchmark_contamination(spark, sample_folder)
    assert (
        any(expected.values())
        and dict(result_df.select("doc_id", "item_ids").collect()) == expected
    )


def test_toxicity_f1_score_on_held_out_labels(spark, sample_folder):
    labels_df = spark.read.parquet(path(sample_folder, queries.LABELS))
    scores_df = queries.toxicity_scores(spark, sample_folder)
    rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert 2 * true_positives / sum(row.predicted + row.toxic for row in rows) > 0.7


def test_each_pipeline_stage_produces_expected_output(spark, tiny_folder):
    benchmark_text = pq.read_table(path(tiny_folder, queries.BENCHMARK))["text"][
        0
    ].as_py()
    footer = "\n".join(random_text(("footer", line), 6) for line in range(30))
    # The insults are synthetic test data.
    synthetic_rows = [
        (1, f"{random_text(1, 200)}\n{footer}"),
        (2, f"{random_text(2, 200)}\n{footer}"),
        (3, f"{random_text(3, 60)} you stup1d w0rthless m0ron"),
        (4, random_text(4, 200)),
        (5, random_text(4, 200).upper()),
        (6, f"{random_text(6, 100)} {benchmark_text} {random_text(7, 100)}"),
    ]
    docs_df = with_conflicting_columns(
        table(spark, synthetic_rows + make_edge_case_documents())
    )
    input_columns, results = docs_df.columns, {}
    for stage_name, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = stage(transform(spark, docs_df, tiny_folder), stage_name)
        results[stage_name] = docs_df.collect()

    def get_synthetic_ids(stage_name: str) -> set[int]:
        return {row.doc_id for row in results[stage_name]} & set(range(10))

    assert (
        get_synthetic_ids("toxicity")
        == get_synthetic_ids("line_dedup")
        == {1, 2, 4, 5, 6}
    )
    texts = {row.doc_id: row.text for row in results["line_dedup"]}
    assert (
        texts[1].endswith(footer)
        and len(texts[2]) < len(synthetic_rows[1][1]) - len(footer) / 2
    )
    assert get_synthetic_ids("simhash_near_dedup") == {1, 2, 4, 6}
    assert get_synthetic_ids("decontamination") == {1, 2, 4}
    packed_doc_ids = to_sorted_tuples(
        [row.doc_id] for row in results["packing"] if row.start == 0
    )
    assert packed_doc_ids == to_sorted_tuples(
        [doc_id] for doc_id in (1, 2, 4, 901, 904, 905, 906, 906, None)
    )
