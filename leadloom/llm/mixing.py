"""Mix sources to target weights by allocating fixed-size blocks of words.

Sainte-Lague apportionment assigns each source a whole number of blocks, then divides them among the source's shards.
Each shard sorts its documents by a seeded hash and samples its quota as a contiguous range of blocks from a seeded
offset, wrapping around as needed, for example to upsample a source. Only the source and shard tables are ever ranked in
full. Large sources don't cause skew: a source with a third of the corpus has a third of the shards.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.llm.columns import group_key, pack_row_struct
from leadloom.llm.tables import read_corpus_table
from leadloom.llm.words import word_count
from leadloom.operators.skew import lookup_join
from leadloom.operators.staging import stage, with_columns_no_pushdown


@dataclass(frozen=True)
class MixConfig:
    """Source mixing settings.

    The mix targets `volume` times the corpus word count and uses each word at most `max_repeats` times. Shards hold
    about `shard_words` words, or more if needed to keep the shard count within `max_shards` plus one per source.
    """

    volume: float = 1.5
    max_repeats: int = 2
    block_words: int = 32
    shard_words: int = 1 << 16
    max_shards: int = 1 << 16
    seed: int = 0


def named_weights(weights: Mapping[str, float], default_weight: float = 0) -> Column:
    """Look up each source's weight by name, falling back to `default_weight`."""
    weight_map = F.create_map(
        *(
            F.lit(item)
            for name, weight in weights.items()
            for item in (name, float(weight))
        )
    )
    return F.coalesce(
        F.try_element_at(weight_map, F.col("source")), F.lit(default_weight)
    )


def cyclic_weights(weights: Sequence[float] = (5, 2, 1)) -> Column:
    """Assign weights round-robin to the sources, sorted by code point with the null source last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.array(*map(F.lit, weights))[source_index % len(weights)]


def allocate_quotas(
    df: DataFrame, key_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add a `quota` column that apportions each group's `seats` among its rows in proportion to `votes`.

    Seats go to the highest Sainte-Lague quotients, votes / (2k - 1). Rounding shifts the total by at most half a seat
    per row, so all but the last few seats of each row are guaranteed. Only the quotients for those few are ranked,
    regardless of the total number of seats. Ties go to the smaller `key_col` value.
    """
    group_window = Window.partitionBy(*group_cols)
    seats = F.col("seats")
    share = F.coalesce(
        F.try_divide("votes", F.sum("votes").over(group_window)), F.lit(0.0)
    )
    slack = F.count("*").over(group_window) / 2
    bounds = {
        "certain": F.greatest(F.floor(share * (seats - slack) - 0.5), F.lit(0)),
        "at_most": F.ceil(share * (seats + slack) + 0.5),
    }
    bounded = df.withColumns(bounds).withColumn(
        "open", seats - F.sum("certain").over(group_window)
    )
    candidates = bounded.withColumn(
        "seat", F.explode(F.sequence(F.col("certain") + 1, "at_most"))
    )
    rank = F.row_number().over(
        group_window.orderBy((F.col("votes") / (2 * F.col("seat") - 1)).desc(), key_col)
    )
    allocated = candidates.withColumn(
        "won", (rank <= F.col("open")) & (F.col("votes") > 0)
    )
    return allocated.groupBy(*df.columns).agg(
        (F.max("certain") + F.count_if("won")).alias("quota")
    )


def _with_targets(sources: DataFrame, weight: Column, config: MixConfig) -> DataFrame:
    """Compute each source's `target` word count by weight, redistributing any excess over its capacity.

    This is water-filling: all uncapped sources end up with the same level of words per unit of weight. With sources
    sorted by capacity per unit of weight, that level is the maximum obtained by filling a prefix of them to capacity
    and dividing the remaining words among the rest.
    """
    global_window = Window.partitionBy()
    capacity = config.max_repeats * F.col("source_size")
    saturation_window = Window.orderBy(
        F.try_divide(capacity, "weight").asc_nulls_last(), "key"
    )
    allocated_words = F.sum(capacity).over(saturation_window) - capacity
    remaining_weight = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(saturation_window)
        + F.col("weight")
    )
    remaining_words = (
        config.volume * F.sum("source_size").over(global_window) - allocated_words
    )
    weighted = sources.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    levels = weighted.withColumn(
        "level",
        F.when(F.col("weight") > 0, F.try_divide(remaining_words, remaining_weight)),
    )
    level = F.coalesce(F.max("level").over(global_window), F.lit(0.0))
    return levels.select(
        "key", "source_size", F.least(capacity, level * F.col("weight")).alias("target")
    )


def _apply_mix_selection(
    df: DataFrame, sizes: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Add the sampling results to `df`. `sizes` is a staged copy of its `doc_id`, `source` and `size` columns."""
    source_key = group_key("source").alias("key")
    doc_hash = F.xxhash64(F.lit(config.seed), "doc_id", "size")
    global_window = Window.partitionBy()
    sources = _with_targets(
        sizes.groupBy("source", source_key).agg(F.sum("size").alias("source_size")),
        weight,
        config,
    )
    shard_words = F.greatest(
        F.lit(config.shard_words),
        F.sum("source_size").over(global_window) / config.max_shards,
    )
    allocation_cols = {
        "shards": F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words)),
        "votes": F.col("target"),
        "seats": F.round(F.sum("target").over(global_window) / config.block_words).cast(
            "bigint"
        ),
    }
    sources = stage(
        allocate_quotas(sources.withColumns(allocation_cols), "key").drop(
            "votes", "seats"
        )
    )

    def assign_shards(documents: DataFrame) -> DataFrame:
        joined = lookup_join(
            documents.select("*", source_key),
            sources,
            ["key"],
            keys_like=sizes.select(source_key),
        )
        return joined.withColumn("shard", F.pmod(doc_hash, "shards"))

    shards = (
        assign_shards(sizes)
        .groupBy("key", "shard", F.col("quota").alias("seats"))
        .agg(F.sum("size").alias("votes"))
    )
    quotas = allocate_quotas(shards, "shard", ["key"]).select(
        "key", "shard", F.col("votes").alias("ring"), "quota"
    )
    shard_window = Window.partitionBy("key", "shard").orderBy(
        doc_hash, "doc_id", "size", "tie_break"
    )
    sharded = assign_shards(df).drop("quota").join(stage(quotas), ["key", "shard"])
    sharded = sharded.withColumn(
        "end",
        F.sum("size").over(shard_window.rowsBetween(Window.unboundedPreceding, 0)),
    )

    shard_size = F.greatest("ring", F.lit(1))
    end = F.col("end")
    first_block = F.pmod(
        F.xxhash64(F.lit(config.seed), "key", "shard"),
        F.ceil(shard_size / config.block_words),
    )
    sample_start = first_block * config.block_words
    sample_end = sample_start + F.least(
        F.col("quota") * config.block_words, config.max_repeats * F.col("ring")
    )

    def count_sampled_before(position: Column) -> Column:
        """Count the sampled words before `position` in the shard, including repeats from wrapping around."""

        def count_up_to(stop: Column) -> Column:
            return F.floor(stop / shard_size) * position + F.least(
                stop % shard_size, position
            )

        return count_up_to(sample_end) - count_up_to(sample_start)

    midpoint = end - F.floor(F.col("size") / 2)
    copies = F.when(
        F.col("size") > 0,
        count_sampled_before(midpoint) - count_sampled_before(midpoint - 1),
    ).otherwise(0)
    return sharded.withColumns(
        {
            "taken": count_sampled_before(end)
            - count_sampled_before(end - F.col("size")),
            "copies": copies,
        }
    )


def _stage_document_sizes(documents: DataFrame) -> DataFrame:
    return stage(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    )


def plan_mix(
    documents: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the sampling plan for each (`doc_id`, `text`, `source`) row, given a source weight expression.

    `size` is the document's word count; `source_size` and `target` are its source's actual and target word counts.
    `taken` is the number of its words covered by the sampled blocks, including repeats; at most two documents per shard
    are partially covered. `copies` is how often its middle word is covered, which rounds the mix to whole documents.

    Null and empty texts have size 0 and are never sampled. Texts longer than a block or shard need no special handling.
    A null source is treated as its own source, and sources with a zero or null weight are not sampled. Each input row
    produces one output row, regardless of duplicates or ids, so empty input gives empty output. Other columns are
    ignored. The result is deterministic for the same rows and seed.
    """
    sizes = _stage_document_sizes(documents)
    selected = _apply_mix_selection(
        sizes.withColumn("tie_break", F.lit(0)), sizes, weight, config
    )
    return selected.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def mix_documents(
    documents: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return each document as many times as its `copies` value from `plan_mix`, preserving all columns."""
    packed = documents.select("doc_id", "source", pack_row_struct())
    packed = with_columns_no_pushdown(
        packed, size=word_count(F.col("row.text")), tie_break=F.xxhash64("row.text")
    )
    selected = _apply_mix_selection(
        packed, _stage_document_sizes(documents), weight, config
    ).filter(F.col("copies") > 0)
    return selected.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of 150% of the corpus with round-robin source weights 5, 2 and 1, using each word at most twice."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), cyclic_weights())
