"""Integration tests for the corpus pipeline. The documents, including toxic and corrupted ones, are synthetic."""

import json

import pytest

import corpus_pipeline
from ridgepole.errors import RidgepoleError
from ridgepole.sources import files
from ridgepole.sources.scratch import get_shared_folder
from tests.builders import Stopped, inject_failure
from tests.llm.samples import make_documents_df, generate_text, with_extra_columns

BENCHMARK_ITEM = generate_text(900, 30)
CLEAN_DOCS = [(n, generate_text(n, 100 + 3 * n)) for n in range(60)]
TOXIC_DOCS = [(n, f"{generate_text(n)} You zib.") for n in range(100, 112)]
LOW_QUALITY_DOCS = [
    (200, "### ".join(generate_text(200).split())),
    (201, "too short"),
    (202, None),
    (203, ""),
]
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[5][1].replace(" ", "  ")),
    (301, generate_text(400, 8000) + " Fin."),
    CLEAN_DOCS[6],
]
CONTAMINATED_DOCS = [
    (
        400,
        f"{generate_text(401)} {BENCHMARK_ITEM.replace(' ', ' well ', 2)} {generate_text(402)}",
    )
]
EDGE_CASE_DOCS = [(60, generate_text(400, 8000)), (None, generate_text(500))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    labels = [(doc_id, 0) for doc_id, _ in CLEAN_DOCS[:50]] + [
        (doc_id, 1) for doc_id, _ in TOXIC_DOCS[:9]
    ]
    make_documents_df(
        spark,
        CLEAN_DOCS
        + TOXIC_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS
        + EDGE_CASE_DOCS,
    ).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def get_sorted_ids(rows):
    return sorted((row[0] for row in rows), key=str)


def test_each_filter_removes_only_its_target_documents(spark, scratch, folder):
    docs_df = with_extra_columns(
        spark.read.parquet(f"{folder}/documents.parquet"),
        "row",
        "kept",
        "leaks",
        "n_tokens",
        "key",
    )
    for (_, stage), expected_removed in zip(
        corpus_pipeline.STAGES,
        [TOXIC_DOCS, LOW_QUALITY_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS],
    ):
        filtered_df = scratch.pin(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        assert get_sorted_ids(
            filtered_df.collect() + expected_removed
        ) == get_sorted_ids(docs_df.collect())
        docs_df = filtered_df
    assert set(
        get_sorted_ids(corpus_pipeline.pack(spark, docs_df, folder).collect())
    ) == set(get_sorted_ids(CLEAN_DOCS + EDGE_CASE_DOCS))


def test_interrupted_run_resumes_and_packs_filtered_documents(
    spark, folder, tmp_path, monkeypatch
):
    initial_scratch_bytes = files.size_in_bytes(spark, get_shared_folder(spark))
    inject_failure(monkeypatch, corpus_pipeline, "drop_contaminated")
    with pytest.raises(Stopped):
        corpus_pipeline.run(spark, folder, str(tmp_path))
    inject_failure(monkeypatch, corpus_pipeline, "drop_near_duplicates")
    packing_plan_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    assert get_sorted_ids(
        packing_plan_df.filter("token_start = 0").collect()
    ) == get_sorted_ids(CLEAN_DOCS + EDGE_CASE_DOCS)
    assert json.loads((tmp_path / "benchmark_decontamination.json").read_text())[
        "rows"
    ] == len(CLEAN_DOCS + EDGE_CASE_DOCS)
    assert files.size_in_bytes(spark, get_shared_folder(spark)) == initial_scratch_bytes


def test_resume_rejects_results_from_different_input(
    spark, folder, small_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, sf_dir: docs)]
    )
    first_run_df = corpus_pipeline.run(spark, folder, str(tmp_path))
    assert (
        corpus_pipeline.run(spark, f"{folder}/", str(tmp_path)).inputFiles()
        == first_run_df.inputFiles()
    )
    with pytest.raises(RidgepoleError, match="holds results from"):
        corpus_pipeline.run(spark, small_dir, str(tmp_path))


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stages_handle_empty_input_and_all_null_rows(spark, folder, name, stage):
    assert stage(spark, make_documents_df(spark, []), folder).isEmpty()
    expected_count = {"quality_rules": 0, "simhash_near_dedup": 1}.get(name, 2)
    assert (
        stage(
            spark, make_documents_df(spark, [(None, None)] * 2, None, None), folder
        ).count()
        == expected_count
    )
