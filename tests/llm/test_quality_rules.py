from collections import Counter
from random import Random

import numpy as np
import pytest

from leadloom.llm.quality_rules import (
    QualityRules,
    filter_by_rules,
    evaluate_documents,
    run_adaptive_quality_rules,
)
from leadloom.llm.quantiles import (
    RELATIVE_ERROR,
    merge,
    estimate_quantiles,
    build_quantile_sketches,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    random_text,
    split_words,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import explain_plan


def reference_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = sum(map((text or "").count, "#*$%&|<>")), len(
        words
    ) < 50 or 2 * n_repeated_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def with_symbols(text: str) -> str:
    return text.replace(" ", "* ")


def test_metrics_match_reference_for_edge_case_texts(large_spark):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "#*$%&|<>!\nb\n\nb\n \n \nb\r\nb",
        random_text(1, 49),
        random_text(1, 50),
        f"{random_text(1, 15)} {random_text(2, 30)} {random_text(1, 15)}",
        f"{random_text(1, 15)} {random_text(2, 29)} {random_text(1, 15)}",
        random_text(3, 200_000),
        "word " * 50_000,
        *("".join(rng.choices("ab \n", k=60)) for _ in range(100)),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    evaluated_df = evaluate_documents(
        with_conflicting_columns(
            make_dataframe(large_spark, "documents", rows),
            "n_words kept group measures",
        )
    )
    assert Counter(row[:7] for row in evaluated_df.collect()) == Counter(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )
    assert "Python" not in explain_plan(evaluated_df)


def test_thresholds_adapt_per_language_and_source(large_spark):
    inliers = [
        *((i, random_text(i, 80), "en", "news") for i in range(30)),
        *((100 + i, with_symbols(random_text(i, 80)), "en", None) for i in range(9)),
        *((200 + i, random_text(i, 80, syllables=7), "de", "news") for i in range(9)),
        (
            300,
            random_text("a small source of a known language", 80, syllables=7),
            "de",
            "blog",
        ),
        (301, random_text("an unknown language", 80), None, None),
    ]
    outliers = [
        (400, with_symbols(random_text(400, 80)), "en", "news"),
        (401, random_text(401, 80, syllables=7), "en", "news"),
        (402, random_text(402, 80), "de", "news"),
        (403, random_text(403, 80), "de", "blog"),
        (404, random_text(404, 20), "en", "news"),
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(large_spark, "documents", inliers + outliers),
        "row kept n_words limits a.b",
    )
    filtered_df = filter_by_rules(docs_df, QualityRules(min_documents=8))
    assert filtered_df.columns == docs_df.columns
    assert sorted(filtered_df.collect()) == sorted(
        docs_df.filter("doc_id < 400").collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(make_dataframe(spark, "documents", [])).collect() == []


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    values = np.concatenate(
        [np.zeros(300), np.random.default_rng(1).lognormal(0, 4, 1700)]
    )
    df = make_dataframe(
        spark,
        "name string, half int, value double",
        [("a", i % 2, value) for i, value in enumerate(values)],
    )
    merged_df = merge(build_quantile_sketches(df, ["name", "half"], "value"), ["name"])
    assert sorted(merged_df.collect()) == sorted(
        build_quantile_sketches(df, ["name"], "value").collect()
    )
    probabilities = {"tenth": 0.1, "quarter": 0.25, "most": 0.99}
    exact_quantiles = np.quantile(
        values, list(probabilities.values()), method="inverted_cdf"
    )
    assert estimate_quantiles(merged_df, ["name"], probabilities).first()[
        1:
    ] == pytest.approx([2000, *exact_quantiles], rel=RELATIVE_ERROR)


def test_rejects_low_quality_and_keeps_clean_sample_documents(spark, sample_dir):
    results_by_doc = {
        row.doc_id: row
        for row in run_adaptive_quality_rules(spark, sample_dir).collect()
    }
    expected = {
        row["doc_id"]: reference_metrics(row["text"])
        for row in stored_rows(sample_dir, "documents")
    }
    assert {doc_id: row[1:7] for doc_id, row in results_by_doc.items()} == expected
    assert not any(row.kept and row.base_failed for row in results_by_doc.values())
    labelled = [
        (row["quality"], results_by_doc[row["doc_id"]])
        for row in stored_rows(sample_dir, "labels")
    ]
    assert not any(row.kept for quality, row in labelled if not quality)
    assert (
        np.mean(
            [row.kept for quality, row in labelled if quality and not row.base_failed]
        )
        > 0.99
    )
