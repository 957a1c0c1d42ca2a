from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

import corpus_pipeline
from leadloom.operators.staging import stage
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    random_text,
    with_conflicting_columns,
    write_corpus,
)


def make_low_quality_text(seed: int) -> str:
    """Generate synthetic text that passes every quality rule but is labelled as low quality."""
    return random_text(seed, 120).upper().replace(" ", "! ")


def test_every_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    clean = [(i, random_text(i, 120), "en", "ab"[i % 2]) for i in range(60)]
    clean += [
        (60, random_text(60, 3000), None, None),
        (None, random_text("no id", 120), "en", "a"),
    ]
    low_quality = [
        (100 + i, make_low_quality_text(100 + i), "en", "a") for i in range(20)
    ]
    duplicates = [
        (200, clean[0][1], "en", "a"),
        (201, clean[1][1] + " more", "en", "b"),
        clean[2],
    ]
    invalid = [
        *enumerate(EDGE_CASE_TEXTS, 300),
        (400, random_text(400, 120).replace(" ", " | "), "en", "a"),
        (401, "so " * 99),
    ]
    rows = clean + low_quality + duplicates + invalid
    labels = [
        *((doc_id, 1) for doc_id in range(40)),
        *((doc_id, 0) for doc_id in range(100, 115)),
    ]
    data_dir = write_corpus(tmp_path, documents=rows, labels=labels)

    docs_df = with_conflicting_columns(
        make_dataframe(spark, "documents", rows), "row kept score size copies ids"
    )
    results = {"input": docs_df}
    for name, transform in corpus_pipeline.STAGES:
        results[name] = docs_df = stage(transform(spark, docs_df, data_dir))
    id_counts = {
        name: Counter(row.doc_id for row in df.collect())
        for name, df in results.items()
    }

    assert all(
        df.columns == results["input"].columns for df in list(results.values())[:-1]
    )
    assert id_counts["quality_rules"] == Counter(
        row[0] for row in clean + low_quality + duplicates
    )
    assert id_counts["quality_classifier"] == Counter(
        row[0] for row in clean + duplicates
    )
    assert id_counts["near_dedup"] == Counter(row[0] for row in clean)
    assert {id_counts["source_mixing"][row[0]] for row in clean if row[3] == "a"} == {2}
    assert {id_counts["source_mixing"][row[0]] for row in clean if row[3] == "b"} == {
        1,
        2,
    }
    assert (
        Counter(row.doc_id for row in docs_df.filter("start = 0").collect())
        == id_counts["source_mixing"]
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality_rules", {1: 2, 2: 1, 3: 1, None: 1}),
        ("quality_classifier", {1: 2, 2: 1, 3: 1, 4: 1, 5: 1, None: 2}),
        ("near_dedup", {1: 1, 3: 1, 4: 1, 5: 1, None: 2}),
        ("source_mixing", {1: 4, 2: 2, 3: 2, None: 2}),
        ("packing", {1: 2, 2: 1, 3: 1, 4: 1, 5: 1, None: 2}),
    ],
)
def test_each_stage_handles_unfiltered_edge_case_rows(spark, tmp_path, name, expected):
    duplicate_fields = (random_text(1, 64), "en", "a")
    edge_cases = [
        (1, *duplicate_fields),
        (1, *duplicate_fields),
        (2, *duplicate_fields),
        (None, random_text(2, 64), None, "a"),
        (4, "", "en", "a"),
        (5,),
        (),
    ]
    # Both sources have the same word count, so mixing samples the null source once and source "a" twice.
    long_docs = [
        (3, random_text(3, 32_000), "en", "a"),
        (6, random_text(6, 32_256), None, None),
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, "documents", edge_cases + long_docs),
        "row kept key count digest turns tie_break a.b",
    )
    docs_df = docs_df.withColumn("limits", F.create_map(F.lit("n"), "doc_id"))
    result_df = stage(
        dict(corpus_pipeline.STAGES)[name](spark, docs_df, write_corpus(tmp_path))
    )
    if name == "packing":
        result_df = result_df.filter("start = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert Counter(
        row.doc_id for row in result_df.select("doc_id").collect()
    ) == expected | {6: 1}


def test_failed_run_resumes_after_last_persisted_stage(spark, tmp_path, monkeypatch):
    calls = []

    def drop_first(spark, df, sf_dir):
        calls.append("drop_first")
        return stage(df).filter("doc_id > 1")

    def fail_once(spark, df, sf_dir):
        calls.append("fail_once")
        return (
            df.withColumn("text", F.raise_error("lost").cast("string"))
            if len(calls) == 2
            else df
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", drop_first), ("second", fail_once)]
    )
    data_dir = write_corpus(tmp_path, documents=[(1, "one"), (2, "two")])
    output_dir = str(tmp_path / "results")
    with pytest.raises(SparkRuntimeException, match="lost"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    assert [
        row.text for row in corpus_pipeline.run(spark, data_dir, output_dir).collect()
    ] == ["two"]
    assert calls == ["drop_first", "fail_once", "fail_once"]

    (tmp_path / "other").mkdir()
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, write_corpus(tmp_path / "other"), output_dir)


def test_stage_output_is_plain_parquet_and_requires_success_marker(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("only", lambda spark, df, sf_dir: df.filter("doc_id = 1"))],
    )
    data_dir = write_corpus(tmp_path, documents=[(1, "one"), (2, "two")])
    output_dir = tmp_path / "results"
    corpus_pipeline.run(spark, data_dir, str(output_dir))
    (marker,) = output_dir.rglob("_SUCCESS")
    marker.unlink()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("only", lambda spark, df, sf_dir: df)]
    )
    assert corpus_pipeline.run(spark, data_dir, str(output_dir)).count() == 2
    assert sorted(
        spark.read.parquet(str(attempt_dir)).count()
        for attempt_dir in (output_dir / "only").iterdir()
    ) == [1, 2]


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []
