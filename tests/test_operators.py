"""Test the operators' large-data query plans against brute-force implementations."""

from datetime import date, timedelta
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadloom.functions.bits import shift_left
from leadloom.operators.asof import as_of_join
from leadloom.operators.chains import expected_visits
from leadloom.operators.components import connected_components
from leadloom.operators.fuzzy import find_fuzzy_matches
from leadloom.operators.gram import gram_matrix
from leadloom.operators.skew import hot_key_predicate, lookup_join, skewed_left_join
from leadloom.operators.staging import stage
from leadloom.operators.tally import (
    count_distinct_ids,
    pre_aggregate_activity,
    aggregate_activity,
    aggregate_per_bit,
)
from leadloom.operators.timeline import Timeline
from tests.support import large_data_session, assert_same_rows, explain_plan


@pytest.fixture(scope="module")
def facts(large_spark):
    """Return a skewed fact table where a third of the rows have key 0 and another third have a null key."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id") % 500)
    return large_spark.range(0, 6000, 1, 16).withColumn("key", key)


@pytest.fixture(scope="module")
def lookup(large_spark):
    return large_spark.range(600).select(
        F.nullif(F.col("id") % 400, F.lit(7)).alias("key"), F.col("id").alias("n")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(facts, lookup, how):
    assert_same_rows(
        lookup_join(facts, lookup, ["key"], how), facts.join(lookup, "key", how)
    )


def test_skewed_left_join_matches_builtin_join_with_skew_on_either_side(facts, lookup):
    for left, right in ((facts, lookup), (lookup, facts)):
        assert_same_rows(
            skewed_left_join(left, right, "key"), left.join(right, "key", "left")
        )


def test_lookup_join_rejects_full_outer_join(facts):
    with pytest.raises(ValueError):
        lookup_join(facts, facts, ["key"], "full")


def test_detects_hot_keys(facts):
    def collect_hot_keys(**options):
        return {
            row.key
            for row in facts.where(
                hot_key_predicate(facts, ["key"], **options)
            ).collect()
        }

    assert (collect_hot_keys(), collect_hot_keys(skip_nulls=True)) == ({0, None}, {0})
    assert hot_key_predicate(facts, ["id"]) is None
    assert hot_key_predicate(facts, ["key"]) is hot_key_predicate(facts, ["key"])


def test_lookup_join_distributes_hot_key_across_partitions(spark):
    session = large_data_session(spark)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    df = session.range(0, 9600, 1, 32).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )
    joined = lookup_join(df, session.range(9600).toDF("key"), ["key"])
    assert (
        max(
            row["count"]
            for row in joined.groupBy(F.spark_partition_id()).count().collect()
        )
        < 9600 / 10
    )


def test_lookup_join_broadcasts_only_small_tables(spark):
    assert "BroadcastHashJoin" in explain_plan(
        lookup_join(spark.range(10), spark.range(1000), ["id"], "left")
    )
    assert "Broadcast" not in explain_plan(
        lookup_join(spark.range(10), spark.range(10**9), ["id"], "left")
    )


def test_as_of_join_matches_latest_date_on_or_before_event(large_spark):
    first = date(2025, 1, 10)
    second = date(2025, 1, 20)
    day = timedelta(1)
    expected = {
        ("a", first - day, None),
        ("a", first, first),
        ("a", second - day, first),
        ("a", second + day, second),
    }
    expected |= {("a", None, None), ("b", second, None), (None, second, None)}
    events = large_spark.createDataFrame(
        [row[:2] for row in expected], "key string, day date"
    )
    lookup_df = large_spark.createDataFrame(
        product(["a", None], [first, first, second, None]), "key string, mark date"
    )
    assert (
        set(as_of_join(events, lookup_df, ["key"], "day", "mark", "left").collect())
        == expected
    )
    assert set(as_of_join(events, lookup_df, ["key"], "day", "mark").collect()) == {
        row for row in expected if row[2]
    }


def test_activity_aggregations_match_count_distinct(facts):
    is_lead = F.col("id") % 2 == 0
    entity_id = F.when(F.col("id") < 3000, F.col("key")).otherwise(F.col("id"))
    activity = facts.select(
        (F.col("id") % 7).cast("int").alias("cell"),
        F.when(is_lead, entity_id).alias("lead_id"),
        F.when(~is_lead, entity_id.cast("string")).alias("sale_key"),
        F.lit(0.5).alias("amount"),
    )
    # Each `cell` value maps to three consecutive groups, so adjacent values have overlapping groups.
    exploded = activity.withColumn(
        "position", F.explode(F.sequence("cell", F.col("cell") + 2))
    )
    aggregations = (
        F.count_distinct("lead_id"),
        F.count_distinct("sale_key"),
        F.sum("amount"),
    )
    expected = (
        exploded.groupBy("position")
        .agg(*aggregations)
        .toDF("position", "lead", "sale", "revenue")
    )
    assert_same_rows(aggregate_activity(exploded, ["position"]), expected)
    for df in (activity, pre_aggregate_activity(activity, ["cell"])):
        actual = aggregate_per_bit(
            df.withColumn("bits", shift_left(0b111, F.col("cell"))), []
        )
        assert_same_rows(actual, expected.drop("revenue"))


def test_count_distinct_ids_is_exact(spark):
    ids = [*range(-130, 130), 2**63 - 1, -(2**63), 2**40]
    df = spark.createDataFrame(product(["a", None], ids * 2), "group string, id bigint")
    counts = count_distinct_ids(
        df,
        ["group"],
        "id",
        every=F.lit(True),
        negative=F.col("id") < 0,
        none=F.lit(False),
    )
    assert set(counts.collect()) == {("a", 263, 131, 0), (None, 263, 131, 0)}


def test_sliced_timeline_matches_builtin_window_functions(facts):
    # Timestamps are dense at first, then hours apart. Half of the events share a single late timestamp.
    skewed_seconds = F.floor(F.pow(F.pmod(F.hash("id"), 3000) / 3000, 6) * 2_000_000)
    event_time = F.timestamp_seconds(
        F.when(F.col("id") % 2 == 0, 1_000_000).otherwise(skewed_seconds)
    )
    events = facts.dropna().withColumn("time", event_time)
    timeline = Timeline(events, "key", "time", "id")
    lookback_micros = 3 * 3600 * 10**6
    actual = timeline.with_next(
        timeline.with_previous(events, "previous", F.col("id")), "next", F.col("id")
    )
    actual = timeline.with_recent_count(
        timeline.with_position(actual, "position"), "recent", lookback_micros, up_to=6
    )
    ordered_window = Window.partitionBy("key").orderBy("time", "id")
    lookback_window = (
        Window.partitionBy("key")
        .orderBy(F.unix_micros("time"))
        .rangeBetween(-lookback_micros, -1)
    )
    expected = {
        "previous": F.lag("id").over(ordered_window),
        "next": F.lead("id").over(ordered_window),
        "position": F.count("*").over(ordered_window),
        "recent": F.least(F.count("*").over(lookback_window), F.lit(6)).cast("int"),
    }
    assert "_slice" in explain_plan(actual)
    assert_same_rows(actual, events.withColumns(expected))


@pytest.mark.parametrize("edges_per_task", [100, 1000])
def test_connected_components_finds_chain_star_and_pair_across_partitions(
    spark, edges_per_task
):
    session = large_data_session(spark)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.minPartitionNum", "8")
    chain = Random(5).sample(range(-300, 300), 600)
    star = range(1000, 1200)
    edges = [
        *pairwise(chain),
        *((leaf, star[-1]) for leaf in star),
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    labels = connected_components(
        session.createDataFrame(edges, "a bigint, b bigint"), edges_per_task
    ).toPandas()
    assert sorted(labels.groupby("component").node.apply(sorted)) == [
        sorted(chain),
        list(star),
        [2000, 2001],
    ]


@pytest.mark.parametrize("cheap_block", [0, 200, 10**9])
def test_fuzzy_matching_finds_all_pairs_within_edit_distance(large_spark, cheap_block):
    rng, alphabet = Random(cheap_block), "abé😀"

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(0, 3)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randint(0, 1) :]
            )
        return text

    references = {
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(30), 300]
        for _ in range(3)
    }
    templates = ("em_aurum_launch_{}", "ab" * 100 + "{}" + "é" * 50)
    references |= {
        template.format("".join(rng.choices(alphabet, k=4)))
        for template in templates
        for _ in range(60)
    }
    variants = {
        apply_random_edits(text) for text in sorted(references) for _ in range(3)
    }
    left = stage(
        large_spark.createDataFrame([(text,) for text in variants], "text string")
    )
    right = stage(
        large_spark.createDataFrame([(text,) for text in references], "known string")
    )
    all_pairs = left.crossJoin(right).withColumn(
        "distance", F.levenshtein("text", "known")
    )
    assert_same_rows(
        find_fuzzy_matches(left, right, cheap_block), all_pairs.where("distance <= 2")
    )


def test_gram_matrix_of_sparse_rows(spark):
    dense = np.random.default_rng(1).integers(-1, 3, size=(50, 6)) * 1.5
    sparse = [(np.flatnonzero(row).tolist(), row[row != 0].tolist()) for row in dense]
    df = spark.createDataFrame(
        [*sparse, ([], [])], "at array<int>, entries array<double>"
    )
    assert gram_matrix(df, F.col("at"), F.col("entries"), 6) == pytest.approx(
        dense.T @ dense
    )


def test_state_elimination_matches_fundamental_matrix(spark):
    rng, num_states = np.random.default_rng(2), 14
    transitions = rng.random((num_states, num_states)) * (
        rng.random((num_states, num_states)) < 0.12
    )
    transitions[:, 0] += 0.1
    transitions /= 1.2 * transitions.sum(axis=1, keepdims=True)
    edges = [
        (str(source), str(target), float(transitions[source, target]))
        for source, target in zip(*transitions.nonzero())
    ]
    visits = expected_visits(
        spark.createDataFrame(edges, "source string, target string, value double"),
        core_states=7,
    )
    actual = {
        (int(source), int(target)): value for source, target, value in visits.collect()
    }
    fundamental_matrix = np.linalg.inv(np.eye(num_states) - transitions)
    assert actual.keys() >= {
        (source, target) for source in range(num_states) for target in (0, source)
    }
    assert actual == pytest.approx(
        {index: fundamental_matrix[index] for index in actual}
    )
