"""Test each pipeline stage on injected bad records, and every job on empty tables. The toxic text is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lotwatch.llm import jobs
from lotwatch.sources.storage import materialize_table
from tests.llm.support import make_documents, prose
from tests.support import running_ahead, collect_sorted_values

TABLES = {
    "documents": dict(
        doc_id=pa.int64(),
        text=pa.string(),
        lang=pa.string(),
        source=pa.string(),
        n_chars=pa.int64(),
    ),
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
JOBS = {job.__name__: job for job in (*jobs.JOBS, corpus_pipeline.run)}


def write_corpus(data_dir, **tables) -> str:
    for name, columns in TABLES.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    benchmark_text = prose(900, 30)
    long_text = prose(901, 70_000)
    rows = [(n, prose(n, 200)) for n in range(60)] + [
        (n, f"{prose(n, 50)} you dunderhead") for n in range(100, 120)
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id, _ in rows]
    rows += [
        (200, f"{long_text} dunderhead"),
        (201, rows[1][1]),
        rows[2],
        (202, None),
        (203, " "),
        (None, prose(902, 20)),
    ]
    rows += [
        (204, f"{rows[3][1]} more"),
        (205, f"{prose(903, 80)} {benchmark_text}"),
        (206, long_text),
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=labels,
        benchmark=[(1, benchmark_text), (2, None)],
    )

    docs_df = make_documents(spark, rows)
    remaining_ids = [doc_id for doc_id, _ in rows]
    schema = docs_df.dtypes
    dropped_ids_by_stage = [[*range(100, 120), 200], [2, 201, 202], [204], [205], []]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage, strict=True
    ):
        assert docs_df.dtypes == schema
        docs_df = materialize_table(stage(spark, docs_df, data_dir))
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert sorted(collect_sorted_values(docs_df, "doc_id"), key=str) == sorted(
            remaining_ids, key=str
        )
    assert docs_df.filter("n_tokens = 0 OR n_tokens <> size(ids)").isEmpty()
    assert collect_sorted_values(
        corpus_pipeline.run(spark, data_dir), "doc_id", "ids"
    ) == collect_sorted_values(docs_df, "doc_id", "ids")


@pytest.fixture(scope="module")
def checks(request, spark, tmp_path_factory):
    data_dir = write_corpus(tmp_path_factory.mktemp("empty"))

    def assert_empty_result(job_name):
        result_df = JOBS[job_name](spark, data_dir)
        assert result_df.columns[0] in ("doc_id", "page_id")
        assert result_df.collect() == []

    with running_ahead(request, assert_empty_result) as futures:
        yield futures


@pytest.mark.parametrize("case", [(name,) for name in JOBS], ids="-".join)
def test_job_returns_empty_result_for_empty_tables(checks, case):
    checks[case].result()
