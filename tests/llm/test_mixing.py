import heapq
from collections import Counter, defaultdict
from fractions import Fraction
from random import Random

import pytest

from leadloom.llm.mixing import (
    MixConfig,
    allocate_quotas,
    cyclic_weights,
    mix_documents,
    named_weights,
    plan_mix,
    run_source_mix,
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

SMALL_SHARDS = MixConfig(block_words=8, shard_words=300)


def highest_quotients(votes: list[int], seats: int) -> list[int]:
    quotients = (
        (-Fraction(count, 2 * seat + 1), party)
        for party, count in enumerate(votes)
        if count
        for seat in range(seats)
    )
    seats_by_party = Counter(party for _, party in heapq.nsmallest(seats, quotients))
    return [seats_by_party[party] for party in range(len(votes))]


def reference_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while weights:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if scale * weight > 2 * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(2 * sizes[source], scale * weights.pop(source))
    return targets


def assert_plan_matches_targets(
    plan: list, documents: list[tuple], block_words: int
) -> None:
    assert Counter((row.doc_id, row.size, row.source) for row in plan) == Counter(
        documents
    )
    sizes, sampled_words = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = reference_targets(sizes)
    for row in plan:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert 0 <= row.taken <= 2 * row.size and abs(
            row.copies * row.size - row.taken
        ) < max(1, row.size)
    assert sampled_words == pytest.approx(targets, rel=0.01, abs=2 * block_words)


def test_quota_allocation_matches_sequential_sainte_lague(spark):
    rng = Random(1)
    elections = [
        ([53, 24, 23], 7),
        ([5, 5, 5], 4),
        ([0, 0], 3),
        ([3, 1], 0),
        ([10**6, *[30] * 60], 300),
    ]
    elections += [
        ([rng.randint(0, 9) ** 4 for _ in range(size)], rng.randint(1, 200))
        for size in range(1, 30)
    ]
    rows = [
        (i, *party, seats)
        for i, (votes, seats) in enumerate(elections)
        for party in enumerate(votes)
    ]
    parties_df = make_dataframe(
        spark, "election int, party int, votes bigint, seats bigint", rows
    )
    quotas = defaultdict(list)
    for row in sorted(allocate_quotas(parties_df, "party", ["election"]).collect()):
        quotas[row.election].append(row.quota)
    assert quotas[0] == [3, 2, 2] and list(quotas.values()) == [
        highest_quotients(*election) for election in elections
    ]


def test_sample_mix_matches_targets(spark, sample_dir):
    plan_df = run_source_mix(spark, sample_dir)
    rows = stored_rows(sample_dir, "documents")
    documents = [
        (row["doc_id"], len(split_words(row["text"])), row["source"]) for row in rows
    ]
    assert_plan_matches_targets(plan_df.collect(), documents, MixConfig().block_words)
    assert "Python" not in explain_plan(plan_df)


def test_plan_is_independent_of_partitioning_with_skew_and_edge_cases(
    spark, large_spark
):
    rng = Random(2)
    sources = ["hot"] * 6 + ["Zebra", "apple", "é", "😀", "\uffff", "", None]
    rows = [
        (doc_id, random_text(doc_id, rng.randint(1, 90)), "en", rng.choice(sources))
        for doc_id in range(400)
    ]
    rows += [
        (500 + i, text, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, random_text(1, 5000)])
    ]
    rows += [
        rows[0],
        rows[0],
        (None, "no id", "en", "hot"),
        (600, "", "en", "wordless"),
    ]
    docs_df = with_conflicting_columns(
        make_dataframe(large_spark, "documents", rows),
        "size key shard row copies target",
    )
    plan = plan_mix(docs_df.repartition(5), cyclic_weights(), SMALL_SHARDS).collect()
    assert_plan_matches_targets(
        plan, [(row[0], len(split_words(row[1])), row[3]) for row in rows], 8
    )
    reordered_plan_df = plan_mix(
        make_dataframe(spark, "documents", rows[::-1]), cyclic_weights(), SMALL_SHARDS
    )
    assert Counter(reordered_plan_df.collect()) == Counter(plan)
    mixed_df = mix_documents(docs_df, cyclic_weights(), SMALL_SHARDS)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row[0] for row in mixed_df.collect()) == Counter(
        row.doc_id for row in plan for _ in range(row.copies)
    )


def test_named_weights_and_seed_determine_sample(spark):
    docs_df = make_dataframe(
        spark,
        "documents",
        [(doc_id, "w " * 8, None, "abc"[doc_id % 3]) for doc_id in range(300)],
    )
    configs = [MixConfig(volume=0.4, block_words=8, seed=seed) for seed in (1, 2)]
    first, second = (
        mix_documents(docs_df, named_weights({"a": 3, "b": 1}), config).collect()
        for config in configs
    )
    assert (
        Counter(row.source for row in first)
        == Counter(row.source for row in second)
        == {"a": 90, "b": 30}
    )
    assert len(set(first)) == 120 and set(first) != set(second)


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(make_dataframe(spark, "documents", []), cyclic_weights()).collect()
        == []
    )
