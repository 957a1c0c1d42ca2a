"""An exact similarity join on Levenshtein distance two or less that avoids a cross join.

Three filters generate candidate pairs, with no false negatives:

1. Blocking: each reference string is split into eight segments. Two edits affect at most two, so a match contains
   the other six, slightly shifted. Each choice of two omitted segments defines a blocking key, and matches share one.
2. Prefix and suffix trimming: the remainders (the omitted segments) must also be within the distance. A block's common
   prefix and suffix are removed first, which never increases the distance, so long templated names are compared only
   on the part that varies.
3. Deletion neighbourhoods: thousands of templated names can share a block. Matching remainders become equal after
   deleting up to two characters from each, so the deletion variants serve as join keys. This is applied when it
   generates fewer rows than the block has strings.

The cost per string therefore depends on its length and match count, not on the total number of strings.
"""

from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.operators.skew import lookup_join
from leadloom.operators.staging import stage, with_columns_no_pushdown
from leadloom.session import shuffle_partitions

MAX_DISTANCE = 2
# Skip further filtering of a block if checking a string against it takes at most this many character comparisons.
MAX_CHEAP_BLOCK_SIZE = 5000
_SEGMENTS = 8


def find_fuzzy_matches(
    texts: DataFrame, known: DataFrame, cost_threshold: int = MAX_CHEAP_BLOCK_SIZE
) -> DataFrame:
    """Return all pairs within edit distance two as `text`, `known` and `distance`.

    Each input must be a single column of distinct strings. Both are read more than once, so stage them if they are
    expensive to compute.
    """
    texts = texts.toDF("text").withColumn("text_id", F.xxhash64("text"))
    known = known.toDF("known").withColumn("known_id", F.xxhash64("known"))
    known_blocks = _blocking_keys(
        known, [(*pair, 0, 0) for pair in combinations(range(_SEGMENTS), 2)]
    )
    costly_blocks = stage(_costly_blocks(known_blocks, cost_threshold))
    candidates = (
        _signatures(_blocking_keys(texts, _alignments()), costly_blocks)
        .toDF("text_id", "text_part", "signature")
        .join(
            _signatures(known_blocks, costly_blocks).toDF(
                "known_id", "known_part", "signature"
            ),
            "signature",
        )
        .filter(F.levenshtein("text_part", "known_part", MAX_DISTANCE) >= 0)
        .select("text_id", "known_id")
        .distinct()
    )
    pairs = (
        candidates.join(texts, "text_id")
        .join(known, "known_id")
        .select("text", "known")
    )
    return with_columns_no_pushdown(
        pairs, distance=F.levenshtein("text", "known", MAX_DISTANCE)
    ).filter(F.col("distance") >= 0)


def _alignments() -> list[tuple[int, int, int, int]]:
    """Enumerate the alignments for two edits: the two omitted segments and the length change of each."""
    alignments = []
    for first, second in combinations(range(_SEGMENTS), 2):
        if second == first + 1:
            # Adjacent segments form one gap, which also covers two edits in the same segment.
            alignments += [
                (first, second, 0, delta)
                for delta in range(-MAX_DISTANCE, MAX_DISTANCE + 1)
            ]
        else:
            alignments += [
                (first, second, *deltas) for deltas in product((-1, 0, 1), repeat=2)
            ]
    return alignments


def _blocking_keys(
    texts_with_ids: DataFrame, alignments: list[tuple[int, int, int, int]]
) -> DataFrame:
    """Return `block` (hash of the retained segments) and `remainder` (the omitted ones) per `id` and alignment."""
    text = F.col("text")
    alignment_rows = F.expr(
        "inline(array({}))".format(
            ", ".join(f"struct{alignment}" for alignment in alignments)
        )
    )
    # The input is small but has a high fan-out, so repartition explicitly instead of relying on Spark's sizing.
    repartitioned = texts_with_ids.toDF("text", "id").repartition(
        shuffle_partitions(texts_with_ids.sparkSession), "id"
    )
    aligned = repartitioned.select(
        "*", alignment_rows.alias("first", "second", "first_gain", "second_gain")
    )
    first = F.col("first")
    second = F.col("second")
    first_delta = F.col("first_gain")
    total_delta = first_delta + F.col("second_gain")
    with_length = aligned.withColumn("known_length", F.length(text) - total_delta)

    def segment_offset(segment: Column) -> Column:
        return F.floor(segment * F.col("known_length") / _SEGMENTS).cast("int")

    offsets = [
        F.lit(0),
        segment_offset(first),
        segment_offset(first + 1) + first_delta,
        segment_offset(second) + first_delta,
        segment_offset(second + 1) + total_delta,
        F.length(text),
    ]
    prefix, first_gap, middle, second_gap, suffix = (
        text.substr(start + 1, end - start) for start, end in zip(offsets, offsets[1:])
    )
    merged_gap = text.substr(offsets[1] + 1, offsets[4] - offsets[1])
    return with_length.filter(F.col("known_length") >= 0).select(
        "id",
        F.xxhash64("known_length", first, second, prefix, middle, suffix).alias(
            "block"
        ),
        F.when(second == first + 1, merged_gap)
        .otherwise(F.concat(first_gap, second_gap))
        .alias("remainder"),
    )


def _costly_blocks(known_blocks: DataFrame, cost_threshold: int) -> DataFrame:
    """Return the blocks whose comparison cost exceeds `cost_threshold`.

    `head` and `tail` are the common prefix and suffix lengths of a block's remainders. `crowded` flags the blocks
    that should use deletion neighbourhoods.
    """
    remainder = F.col("remainder")
    block_sizes = known_blocks.groupBy("block").agg(
        F.count("*").alias("texts"), F.max(F.length(remainder)).alias("length")
    )
    costly_blocks = stage(
        block_sizes.filter(F.col("texts") * F.col("length") ** 2 > cost_threshold)
    )
    trimmed_length = F.greatest(
        F.col("length") - F.col("head") - F.col("tail"), F.lit(0)
    )
    return (
        lookup_join(known_blocks, costly_blocks, ["block"])
        .groupBy(*costly_blocks.columns)
        .agg(
            _common_prefix_length(remainder).alias("head"),
            _common_prefix_length(F.reverse(remainder)).alias("tail"),
        )
        .select(
            "block",
            "head",
            "tail",
            (F.col("texts") > trimmed_length**2 / 2).alias("crowded"),
        )
    )


def _common_prefix_length(text: Column) -> Column:
    """Aggregate equal-length strings to their common prefix length by comparing the minimum and maximum."""
    char_matches = F.zip_with(
        F.split(F.min(text), ""),
        F.split(F.max(text), ""),
        lambda low, high: low == high,
    )
    return (F.array_position(F.array_append(char_matches, False), False) - 1).cast(
        "int"
    )


def _signatures(blocks: DataFrame, costly_blocks: DataFrame) -> DataFrame:
    """Return the string id, trimmed remainder and join key, with one row per deletion variant in `crowded` blocks."""
    remainder = F.col("remainder")
    trimmed = remainder.substr(
        F.col("head") + 1, F.length(remainder) - F.col("head") - F.col("tail")
    )
    df = lookup_join(blocks, costly_blocks, ["block"], "left").withColumn(
        "part", F.coalesce(trimmed, remainder)
    )
    deletion_source = F.when(F.col("crowded"), F.col("part")).otherwise("")
    # Position 0 means no deletion. Delete the later position first so that the earlier one stays valid.
    df = df.withColumn(
        "later", F.explode(F.sequence(F.lit(0), F.length(deletion_source)))
    )
    df = df.withColumn(
        "earlier",
        F.explode(F.sequence(F.lit(0), F.greatest(F.col("later") - 1, F.lit(0)))),
    )
    deletion_variant = _delete_char(
        _delete_char(deletion_source, F.col("later")), F.col("earlier")
    )
    # Spark's size estimate ignores the fan-out, so hint a sort-merge join to prevent a broadcast.
    return df.select("id", "part", F.xxhash64("block", deletion_variant)).hint("merge")


def _delete_char(text: Column, position: Column) -> Column:
    return F.when(position == 0, text).otherwise(
        F.overlay(text, F.lit(""), position, 1)
    )
