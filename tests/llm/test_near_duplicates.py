import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadloom.llm import near_duplicates
from leadloom.llm.minhash import CirculantMinHash, SimilarityConfig
from leadloom.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    run_near_duplicate_groups,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    random_text,
    split_words,
    stored_rows,
    with_conflicting_columns,
)

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=Fraction(85, 100))
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_groups(
    texts: dict[int, str | None], config: SimilarityConfig
) -> list[tuple]:
    shingles = {}
    inverted_index = defaultdict(list)
    size = config.shingle_words
    for doc_id, text in sorted(texts.items()):
        words = split_words((text or "").translate(_LOWER))
        shingles[doc_id] = {
            tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))
        } - {()}
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, num_shingles in Counter(map(tuple, inverted_index.values())).items():
        overlaps.update(dict.fromkeys(combinations(doc_ids, 2), num_shingles))
    component = {doc_id: doc_id for doc_id in shingles}
    for (a, b), overlap in overlaps.items():
        if component[a] != component[b] and overlap >= config.threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                doc_id: low if root == high else root
                for doc_id, root in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in component.items()
    ]


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = rng.choice(["the", "of", random_text(rng.random(), 1)])
    return " ".join(words)


def test_signature_uses_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(SimilarityConfig(universe_bits=10))
    elements = np.arange(-900, 900, 3)
    pi = minhash.pi[:1024]
    permuted = minhash.sigma[elements % 1024]
    assert sorted(pi) == sorted(minhash.sigma) == list(range(1024))
    assert minhash.signatures([elements])[0].tolist() == [
        np.roll(pi, -shift)[permuted].min() for shift in range(192)
    ]


def test_signature_and_band_collision_rates_follow_jaccard_similarity():
    minhash = CirculantMinHash(TRIGRAM_SIMILARITY)
    pools = np.random.default_rng(1).integers(2**62, size=(500, 200))
    left = minhash.signatures(list(pools[:, :185]))
    right = minhash.signatures(list(pools[:, 15:]))
    same_bucket = minhash.buckets(left) == minhash.buckets(right)
    assert (left == right).mean() == pytest.approx(0.85, abs=0.01)
    assert (
        same_bucket.mean()
        == pytest.approx(0.85**TRIGRAM_SIMILARITY.band_size, abs=0.02)
        and same_bucket.any(axis=1).all()
    )
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=Fraction(1, 100))


def test_sample_groups_match_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in stored_rows(sample_dir, "documents")}
    assert sorted(
        run_near_duplicate_groups(spark, sample_dir).collect()
    ) == brute_force_groups(texts, TRIGRAM_SIMILARITY)


def test_skewed_buckets_preserve_groups_without_all_pairs_comparison(
    large_spark, monkeypatch
):
    rng = Random(4)
    passage = random_text("passage", 60)
    chain_words = random_text("chain", 400).split()
    texts = [
        *(
            apply_random_edits(
                random_text("original", 150), rng.choice([0, 1, 2, 4, 5, 6, 9]), rng
            )
            for _ in range(400)
        ),
        *(f"{passage} {random_text(seed, rng.randint(3, 40))}" for seed in range(300)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 5)),
        # A Jaccard similarity of 17/20 is exactly at the threshold, and 16/19 is just below it.
        *(
            random_text("at", 22),
            random_text("at", 19),
            random_text("below", 21),
            random_text("below", 18),
        ),
        *(
            random_text("long", 60_000),
            apply_random_edits(random_text("long", 60_000), 900, rng),
            "two words",
            "TWO\twords",
            "É",
            "é",
        ),
        *EDGE_CASE_TEXTS * 2,
    ]
    texts = dict(zip(rng.sample(range(-5000, 5000), len(texts)), texts))
    verify = near_duplicates._verified
    pair_counts = []

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    groups_df = near_duplicate_groups(
        make_dataframe(large_spark, "documents", list(texts.items())),
        TRIGRAM_SIMILARITY,
    )
    assert sorted(groups_df.collect()) == brute_force_groups(texts, TRIGRAM_SIMILARITY)
    assert sum(pair_counts) < 5 * len(texts)


def test_scales_to_20k_near_duplicates_and_20k_below_threshold(spark):
    def make_templated_docs(first_id: int, template: str, num_unique_words: int):
        unique_words = (
            F.format_string(f"%d-{i}", "id") for i in range(num_unique_words)
        )
        text = F.concat_ws(" ", F.lit(template), *unique_words)
        return spark.range(first_id, first_id + 20_000).select(
            F.col("id").alias("doc_id"), text.alias("text")
        )

    # Pairwise Jaccard similarity is 40/46 within the first group and 40/48 within the second.
    docs_df = make_templated_docs(0, random_text(1, 42), 3).union(
        make_templated_docs(20_000, random_text(2, 42), 4)
    )
    groups_df = near_duplicate_groups(docs_df, TRIGRAM_SIMILARITY)
    assert (
        groups_df.filter("component_id = if(doc_id < 20000, 0, doc_id)").count()
        == 40_000
    )


def test_keeps_one_document_per_group_and_preserves_columns(large_spark):
    text = random_text(1, 200)
    other = random_text(2, 200)
    expected = [
        (1, text),
        (5, other),
        (5, random_text(3, 200)),
        (6, None),
        (7, None),
        (8, ""),
        (None, text),
    ]
    duplicates = [
        (2, text.upper()),
        (3, apply_random_edits(text, 2, Random(1))),
        (1, text),
        (9, other),
        (9, other),
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(large_spark, "documents", duplicates + expected),
        "row kept node count digest",
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and Counter(
        row[:2] for row in deduped_df.collect()
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_dataframe(spark, "documents", [])).collect() == []
