"""Tests that each pipeline stage is applied to the output of the previous stage."""

import subprocess
import sys
from collections import Counter
from itertools import accumulate
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark import cloudpickle

import corpus_pipeline
from indexpanel.llm.html_text import extract_page_text
from indexpanel.llm.secrets import BASE_RULES, SecretScanner
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_df,
    records,
    add_conflicting_columns,
)

BENCHMARK_SCHEMA = pa.schema([("item_id", pa.int64()), ("text", pa.string())])


@pytest.fixture
def run(spark, tmp_path, out_dir):
    def run_pipeline(
        rows: list[tuple], benchmark_items: list[str]
    ) -> dict[str, list[dict]]:
        add_conflicting_columns(
            make_df(spark, rows), "row", "copies", "start"
        ).write.parquet(f"{tmp_path}/documents.parquet")
        make_df(spark, enumerate(benchmark_items), BENCHMARK_SCHEMA).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        corpus_pipeline.run(spark, str(tmp_path), out_dir)
        return {
            name: records(spark.read.parquet(f"{out_dir}/{name}"))
            for name, _ in corpus_pipeline.STAGES
        }

    return run_pipeline


@pytest.mark.parametrize(
    "broadcast_bytes",
    [1 << 20, -1],
    ids=["small lists", "lists too large to broadcast"],
)
def test_pipeline_filters_deduplicates_decontaminates_mixes_and_tokenises(
    run, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr("indexpanel.operators.joins.BROADCAST_BYTES", broadcast_bytes)
    generator = TextGenerator(0)
    benchmark_item = generator.text(30)
    clean_texts = [*(generator.text(200) for _ in range(59)), generator.text(40_000)]
    bad_texts = [
        f"{generator.text(90)} {generator.edited(benchmark_item, 3)}",
        clean_texts[0],
        generator.edited(clean_texts[1], 2),
        "spam " * 99,
    ]
    rows = [
        (i, text, None, ["a", "b", None][i % 3])
        for i, text in enumerate(clean_texts + bad_texts + EDGE_CASE_TEXTS)
    ]
    results = run([*rows, rows[5]], [benchmark_item])

    def get_doc_ids(stage: str) -> list[int]:
        return [row["doc_id"] for row in results[stage]]

    assert get_doc_ids("quality_rules") == sorted([*range(63), 5])
    assert get_doc_ids("near_duplicates") == [*range(61)]
    assert get_doc_ids("decontamination") == [*range(60)]
    assert set(get_doc_ids("mixing")) <= set(range(60)) and set(
        Counter(get_doc_ids("mixing")).values()
    ) == {1, 2}
    assert get_doc_ids("token_output") == get_doc_ids("mixing")
    assert results["mixing"][0] == results["quality_rules"][0]
    encoded = sorted(results["token_output"], key=lambda row: row["start"])
    assert [row["start"] for row in encoded] == [
        0,
        *accumulate(row["n_tokens"] for row in encoded[:-1]),
    ]


def test_failed_run_resumes_from_first_incomplete_stage(
    spark, run, tmp_path, out_dir, monkeypatch
):
    generator = TextGenerator(1)
    stages = corpus_pipeline.STAGES
    long_item = generator.text(3000)
    rows = [
        (None, generator.text(100)),
        (1, generator.text(100)),
        (2, generator.edited(long_item, 200)),
    ]
    failing_stage = (
        "mixing",
        lambda spark, docs, data_dir: docs.selectExpr(
            "int(raise_error('stopped')) AS doc_id"
        ),
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], failing_stage])
    with pytest.raises(Exception, match="stopped"):
        run(rows, [long_item])

    completed_stages = [
        (name, Mock(side_effect=AssertionError("done twice"))) for name, _ in stages
    ]
    for n_completed in (3, 5):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            completed_stages[:n_completed] + stages[n_completed:],
        )
        assert {
            row["doc_id"]
            for row in records(corpus_pipeline.run(spark, str(tmp_path), out_dir))
        } == {None, 1}


def test_empty_input_produces_empty_stage_outputs(run):
    assert not any(run([], []).values())


def test_executors_do_not_need_package_installed(tmp_path):
    task = cloudpickle.dumps(
        lambda: (
            extract_page_text("<p>x"),
            SecretScanner(BASE_RULES).scan(pa.array(["x"])),
        )
    )
    script = "import pickle, sys; sys.modules['indexpanel'] = None; pickle.load(sys.stdin.buffer)()"
    subprocess.run(
        [sys.executable, "-c", script], input=task, cwd=tmp_path, check=True, timeout=60
    )
