"""Expected visits in an absorbing Markov chain, computed from its sparse transition matrix."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.operators.staging import stage


def expected_visits(transitions: DataFrame, core_states: int = 1500) -> DataFrame:
    """Compute the expected visits to `target` starting from `source`, for each state with itself and its neighbours.

    `transitions` holds the probability `value` of moving from `source` to `target` and must connect all states. The
    result has the same columns. It is a subset of the fundamental matrix (I - Q)^-1, whose full size would be
    quadratic in the number of states.

    Low-degree states are eliminated iteratively, and paths through them become direct transitions. The remaining core
    of at most `core_states` states is inverted in one task. Eliminated states are then restored by back substitution,
    using only their neighbours' visits.
    """
    source, target, value = map(F.col, ("source", "target", "value"))
    zero = F.lit(0.0)
    zero_entries = (
        (target, source, zero),
        (source, source, zero),
        (target, target, zero),
    )
    edges = _sum_entries(
        _explode_entries(transitions, (source, target, value), *zero_entries)
    )
    eliminations = []
    state, self_visits, in_probs, out_probs = map(
        F.col, ("state", "stay", "entering", "leaving")
    )
    while edges.filter(source == target).count() > core_states:
        paths = stage(_elimination_paths(edges))
        eliminations.append(paths)
        for endpoint in ("source", "target"):
            edges = edges.join(
                paths.select(state.alias(endpoint)).distinct(), endpoint, "left_anti"
            )
        edges = _sum_entries(
            edges.unionByName(
                _explode_entries(
                    paths, (source, target, in_probs[0] * self_visits * out_probs[1])
                )
            )
        )
    visits = stage(_invert_matrix(edges))
    for paths in reversed(eliminations):
        out_weight = self_visits * out_probs[0]
        in_weight = in_probs[1] * self_visits
        entries = (
            (state, target, out_weight * value),
            (source, state, value * in_weight),
            (state, state, out_weight * value * in_weight),
        )
        diagonal = _explode_entries(
            paths.select(state, self_visits).distinct(), (state, state, self_visits)
        )
        visits = _sum_entries(
            visits.union(
                _explode_entries(paths.join(visits, ["source", "target"]), *entries)
            ).union(diagonal)
        )
    return visits


def _explode_entries(
    df: DataFrame, *entries: tuple[Column, Column, Column]
) -> DataFrame:
    names = ("source", "target", "value")
    structs = (
        F.struct(*(field.alias(name) for field, name in zip(entry, names)))
        for entry in entries
    )
    return df.select(F.inline(F.array(*structs)))


def _sum_entries(entries: DataFrame) -> DataFrame:
    return stage(entries.groupBy("source", "target").agg(F.sum("value").alias("value")))


def _elimination_paths(edges: DataFrame) -> DataFrame:
    """Return the paths `source` -> `state` -> `target` for each state with the lowest degree in its neighbourhood.

    No two such states are adjacent. `stay` is the expected number of visits before leaving the state. `entering` and
    `leaving` hold the transition probabilities into and out of it, each ordered as [source, target].
    """
    source, target, value = map(F.col, ("source", "target", "value"))
    priorities = edges.groupBy("source").agg(
        F.struct(F.count("*"), F.xxhash64(source), source).alias("standing")
    )
    min_neighbours = (
        edges.join(priorities.toDF("target", "standing"), "target")
        .groupBy("source")
        .agg(
            F.min_by(target, "standing").alias("state"),
            (1 / (1 - F.sum(F.when(source == target, value)))).alias("stay"),
        )
    )
    incident_edges = (
        min_neighbours.filter(source == F.col("state"))
        .drop("source")
        .join(
            edges.filter(source != target).toDF("state", "neighbour", "leaves"), "state"
        )
        .join(edges.toDF("neighbour", "state", "enters"), ["state", "neighbour"])
    )
    return (
        incident_edges.alias("a")
        .join(incident_edges.alias("b"), "state")
        .select(
            "state",
            "a.stay",
            F.col("a.neighbour").alias("source"),
            F.col("b.neighbour").alias("target"),
            F.array("a.enters", "b.enters").alias("entering"),
            F.array("a.leaves", "b.leaves").alias("leaving"),
        )
    )


def _invert_matrix(edges: DataFrame) -> DataFrame:
    def invert(core: pa.Table) -> pa.Table:
        states = core["source"].unique().sort()
        indices = tuple(
            pc.index_in(core[endpoint], states).to_numpy()
            for endpoint in ("source", "target")
        )
        matrix = np.eye(len(states))
        matrix[indices] -= core["value"].to_numpy()
        return pa.table(
            {
                "source": core["source"],
                "target": core["target"],
                "value": np.linalg.inv(matrix)[indices],
            }
        )

    return edges.groupBy().applyInArrow(
        invert, "source string, target string, value double"
    )
