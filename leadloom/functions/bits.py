"""Integer sets as bitmaps, stored as rows of a `word` index and its 64 `bits`: n is bit n mod 64 of word n div 64.

Bitmaps are built and merged with a plain `bit_or` aggregation, with no arrays and no limit on the value range.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SIZE = 64


def shift_left(bits: Column | int, shift: Column) -> Column:
    return F.call_function("shiftleft", F.lit(bits).cast("bigint"), shift.cast("int"))


def shift_right(bits: Column, shift: Column) -> Column:
    return F.call_function("shiftrightunsigned", bits, shift.cast("int"))


def word_index(value: Column) -> Column:
    """Return the index of the word containing `value`, using floor division for negative values too."""
    return F.shiftright(value, WORD_SIZE.bit_length() - 1)


def bit_mask(value: Column) -> Column:
    """Return a word with only the bit for `value` set."""
    return shift_left(1, F.pmod(value, WORD_SIZE))


def add_bitmap_offset(word: Column, bits: Column, offset: Column) -> Column:
    """Add `offset` to every integer in a bitmap word, generating two rows: the shifted word and its overflow."""
    base_word = word + word_index(offset)
    shift = F.pmod(offset, WORD_SIZE)
    overflow = F.when(shift > 0, shift_right(bits, WORD_SIZE - shift)).otherwise(0)
    words = ((base_word, shift_left(bits, shift)), (base_word + 1, overflow))
    return F.inline(
        F.array(
            *(
                F.struct(index.alias("word"), word_bits.alias("bits"))
                for index, word_bits in words
            )
        )
    )
