"""Convert chat logs to instruction-tuning examples for packing. All turns are input; the loss covers only one role."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.llm.packing import (
    VOCABULARY_FILE,
    SequenceLimits,
    assemble_sequences,
    pack_examples,
)
from leadloom.llm.tables import read_corpus_table
from leadloom.llm.tokens import resolve_tokenizer_path
from leadloom.operators.skew import lookup_join
from leadloom.operators.staging import stage


def conversation_examples(
    turns: DataFrame, target_role: str = "assistant", turns_per_example: int = 1024
) -> DataFrame:
    """Group (`conv_id`, `turn`, `role`, `text`) rows into examples for `pack_examples`, with `conv_id` as `doc_id`.

    Each conversation becomes one example, ordered by turn. Long conversations are split at every multiple of
    `turns_per_example`, which bounds the size of an output row without dropping turns.

    Exact duplicates are removed. A row with a null conversation id or turn number becomes a standalone example. When
    rows conflict on a turn number, the one with the smallest hash stays in the conversation and the others become
    standalone examples. Turns with a null role are excluded from the loss, and null texts are treated as empty. Other
    columns are ignored, and empty input gives no examples.
    """
    turn_key = ["conv_id", "turn"]
    hashed_turns = turns.select(
        *turn_key, "role", "text", F.xxhash64("role", "text").alias("wording")
    )
    hash_ranges = hashed_turns.groupBy(*turn_key).agg(
        F.min("wording").alias("chosen"), F.max("wording").alias("rival")
    )
    conflicts = stage(
        hash_ranges.filter(F.col("chosen") < F.col("rival")).drop("rival")
    )

    is_standalone = (
        F.isnull("conv_id") | F.isnull("turn") | (F.col("wording") > F.col("chosen"))
    )
    example_key = [
        "conv_id",
        F.floor(F.col("turn") / turns_per_example),
        F.when(is_standalone, F.struct("turn", "wording")),
    ]
    turn = F.struct(
        "turn", "role", "text", F.col("role").eqNullSafe(target_role).alias("learn")
    )
    grouped = (
        lookup_join(hashed_turns, conflicts, turn_key, "left")
        .groupBy(*example_key)
        .agg(F.collect_set(turn).alias("turns"))
    )
    return grouped.select(
        F.col("conv_id").alias("doc_id"), F.sort_array("turns").alias("turns")
    )


def run_packed_conversations(
    spark: SparkSession,
    data_dir: str,
    tokens: int = 4096,
    segments: int = 16,
    loss_tokens: int = 3584,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pack all conversations into padded sequences of token ids, with a loss mask that marks the assistant's tokens."""
    examples = stage(
        conversation_examples(read_corpus_table(spark, data_dir, "conversations"))
    )
    packed_segments = pack_examples(
        examples,
        resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir),
        SequenceLimits(tokens, segments, loss_tokens),
    )
    return assemble_sequences(packed_segments, tokens)
