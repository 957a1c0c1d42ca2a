import zlib

import numpy as np
import pyarrow as pa
import pytest

from leadloom.llm.classifier import (
    MODEL_NAME,
    NgramFeatureHasher,
    QualityClassifier,
    TrainingConfig,
    filter_by_classifier,
    run_quality_scores,
    train_classifier,
)
from leadloom.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    random_text,
    stored_rows,
    with_conflicting_columns,
    write_corpus,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def make_labelled_text(doc_id: int) -> str:
    """Generate text whose class is determined only by the order of two words."""
    return f"{random_text(doc_id, 6)} {'well made' if doc_id % 2 else 'made well'} {random_text(-doc_id, 6)}"


def test_two_weight_updates_match_hand_computed_values():
    config = TrainingConfig(alpha=1, beta=1, l1=0.1, l2=0, epochs=1)
    example = (np.array([0, 1]), np.array([1.0, 0.1]), 1.0)
    # The gradients are -0.5 and -0.05. The second is within the L1 penalty, so its weight stays exactly zero.
    assert config.learn([example], 2).tolist() == [pytest.approx(0.4 / 1.5), 0]
    # At a probability of 0.566274, z becomes -0.5 - 0.433726 - (0.661905 - 0.5) * 0.266667.
    assert config.learn([example, example], 2)[0] == pytest.approx(
        (0.976901 - 0.1) / 1.661905, rel=1e-5
    )


def test_features_are_independent_of_batching():
    texts = ["a b", "b b a", *EDGE_CASE_TEXTS, "a"]
    buckets, values, _ = NgramFeatureHasher().of(pa.array(texts))
    unbatched = [
        NgramFeatureHasher().of(pa.array([text], pa.string())) for text in texts
    ]
    assert (
        buckets.tolist()
        == np.concatenate([features[0] for features in unbatched]).tolist()
    )
    assert (
        values.tolist()
        == np.concatenate([features[1] for features in unbatched]).tolist()
    )


def test_sharded_training_learns_word_order_regardless_of_partitioning(
    spark, large_spark
):
    edge_cases = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 200_000)], 1000),
        (None, "no id"),
        (1, make_labelled_text(1)),
    ]
    rows = [
        *((doc_id, make_labelled_text(doc_id)) for doc_id in range(400)),
        *edge_cases,
    ]
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(300)),
        (1, 1),
        (None, 1),
        (1000, 0),
        (1001, None),
        (7777, 1),
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, "documents", rows), "label score bucket"
    )
    config = TrainingConfig(examples_per_shard=100, max_examples=280)
    model = train_classifier(
        docs_df, make_dataframe(spark, LABELS_SCHEMA, labels), training=config
    )
    filtered_df = filter_by_classifier(
        docs_df.filter("doc_id between 300 and 399"), model, keep_from=0.5
    )
    assert filtered_df.columns == docs_df.columns and sorted(
        row.doc_id for row in filtered_df.collect()
    ) == [*range(301, 400, 2)]
    scores = [row[0] for row in docs_df.select(model.score(spark)).collect()]
    assert (
        len(scores) == len(rows)
        and all(0 < score < 1 for score in scores)
        and scores[400] == scores[401]
    )
    shuffled_df = make_dataframe(large_spark, "documents", rows[::-1]).repartition(7)
    retrained = train_classifier(
        shuffled_df,
        make_dataframe(large_spark, LABELS_SCHEMA, labels[::-1]),
        training=config,
    )
    assert np.allclose(retrained.weights, model.weights, atol=1e-6)


def test_scores_default_to_half_without_training_data(spark, tmp_path):
    assert run_quality_scores(
        spark, write_corpus(tmp_path, documents=[(1, "a")])
    ).collect() == [(1, False, 0.5, 1)]
    assert run_quality_scores(spark, write_corpus(tmp_path)).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    scored = {
        row.doc_id: row for row in run_quality_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.3)
        for row in scored.values()
    )
    labels = {
        row["doc_id"]: row["quality"] for row in stored_rows(sample_dir, "labels")
    }
    for quality in (0, 1):
        held_out_ids = [
            doc_id
            for doc_id in filter(is_held_out, labels)
            if labels[doc_id] == quality
        ]
        assert (
            np.mean([scored[doc_id].predicted == quality for doc_id in held_out_ids])
            >= 0.95
        )
    flipped_labels = [
        (doc_id, quality ^ is_held_out(doc_id)) for doc_id, quality in labels.items()
    ]
    texts = [
        (row["doc_id"], row["text"]) for row in stored_rows(sample_dir, "documents")
    ]
    rescored_df = run_quality_scores(
        spark, write_corpus(tmp_path, documents=texts, labels=flipped_labels)
    )
    assert {row.doc_id: row for row in rescored_df.collect()} == scored


def test_saved_model_reproduces_trained_model_scores(spark, tiny_dir, warehouse):
    expected_df = run_quality_scores(spark, tiny_dir, warehouse.root.path).select(
        "doc_id", "score"
    )
    model = QualityClassifier.load(spark, warehouse.model_path(MODEL_NAME))
    actual_df = read_corpus_table(spark, tiny_dir, "documents").select(
        "doc_id", model.score(spark)
    )
    assert model.weights.any() and sorted(actual_df.collect()) == sorted(
        expected_df.collect()
    )
