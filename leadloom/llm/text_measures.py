"""Text metrics for quality rules, computed on whole texts with built-in Spark functions and no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.words import WORD_PATTERN, words_of
from leadloom.operators.staging import with_columns_no_pushdown

SYMBOL_PATTERN = "[#*$%&|<>]"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_WINDOW_SIZE = 3


def with_measures(df: DataFrame, text: Column) -> DataFrame:
    """Add the `MEASURES` columns for `text`. All are 0 for null or empty text.

    `word_chars` counts the code points in words. `n_dup_lines` counts lines that contain a word and duplicate an
    earlier line. `n_repeat_words` counts words covered by any repeated trigram, including its first occurrence.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_measures(words: Column) -> Column:
        counts = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            _evaluate_once(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            F.when(
                F.size(words) > _WINDOW_SIZE, _words_in_repeated_windows(words)
            ).otherwise(0),
        )
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in zip(MEASURES, counts))
        )

    return with_columns_no_pushdown(
        df, measures=_evaluate_once(words_of(text), compute_measures)
    ).select(*df.columns, "measures.*")


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `expr` once and pass it to `func`, avoiding per-element recomputation in higher-order functions."""
    return F.transform(F.array(expr), func)[0]


def _find_adjacent_duplicates(
    sorted_items: Column, key: Callable[[Column], Column]
) -> Column:
    def matches_neighbor(item: Column, index: Column) -> Column:
        return key(item).isin(
            key(F.get(sorted_items, index - 1)), key(F.get(sorted_items, index + 1))
        )

    return F.filter(sorted_items, matches_neighbor)


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting packed (hash, position) integers finds a small set of candidates. Comparing their text then rules out
    hash collisions.
    """

    def pack_hash_and_position(start: Column) -> Column:
        return (
            F.shiftleft(
                F.hash(*(words[start + i] for i in range(_WINDOW_SIZE))).cast("bigint"),
                32,
            )
            + start
        )

    def lookup_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", F.slice(words, start + 1, _WINDOW_SIZE)).alias("window"),
            start.alias("start"),
        )

    def find_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
        return _evaluate_once(
            F.sort_array(items),
            lambda sorted_items: _find_adjacent_duplicates(sorted_items, key),
        )

    packed_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - _WINDOW_SIZE), pack_hash_and_position
    )
    candidates = find_duplicates(packed_hashes, lambda packed: F.shiftright(packed, 32))
    duplicates = find_duplicates(
        F.transform(candidates, lookup_ngram), lambda candidate: candidate["window"]
    )
    positions = F.transform(
        duplicates["start"],
        lambda start: F.array(*(start + i for i in range(_WINDOW_SIZE))),
    )
    return F.size(F.array_distinct(F.flatten(positions)))
