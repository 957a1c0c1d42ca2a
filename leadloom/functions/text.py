"""Normalisation of manually entered text into join keys and display names."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadloom.functions.reuse import reusable

# The characters with the Unicode White_Space property. Spark's plain trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Punctuation that separates words in a display name. Apostrophes and digits are not delimiters.
WORD_DELIMITERS = '[]{}()/|\\<>!?@"^#$&~_,.:;*%+-'
PHONE_DIGITS = 10

_DELIMITERS = r"\p{IsWhite_Space}" + re.escape(WORD_DELIMITERS)
_WORD_WITH_DELIMITERS_PATTERN = f"(?!\\z)[^{_DELIMITERS}]*+[{_DELIMITERS}]*+"


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize(text: Column | str) -> Column:
    """Trim and lowercase text for comparing campaign names, tags and statuses."""
    return F.lower(strip(text))


@reusable
def display_name(text: Column | str) -> Column:
    """One spelling for all case and padding variants: " o'NEIL 24H-pro" becomes "O'neil 24h-Pro"."""
    tokens = F.regexp_extract_all(
        normalize(text), F.lit(_WORD_WITH_DELIMITERS_PATTERN), 0
    )
    capitalized = F.transform(
        tokens, lambda token: F.overlay(token, F.upper(F.substring(token, 1, 1)), 1, 1)
    )
    return F.array_join(capitalized, "")


@reusable
def phone_id(phone: Column | str) -> Column:
    """Return the last ten digits of a phone number as a bigint, which is cheap to shuffle; null if it has fewer."""
    digits = F.regexp_replace(phone, "[^0-9]+", "")
    # Prefixing 1 preserves leading zeros, so a single cast is enough to detect numbers that are too short.
    prefixed = F.concat(
        F.lit("1"), F.substring(digits, -PHONE_DIGITS, PHONE_DIGITS)
    ).cast("bigint")
    return F.when(
        prefixed.between(10**PHONE_DIGITS, 2 * 10**PHONE_DIGITS),
        prefixed - 10**PHONE_DIGITS,
    )


def format_phone(phone: Column | str) -> Column:
    """Format a `phone_id` as a zero-padded ten-digit string."""
    return F.lpad(phone, PHONE_DIGITS, "0")


def normalize_email(email: Column | str) -> Column:
    """Normalise an email address, returning null for placeholders without an @."""
    return F.when(F.contains(email, F.lit("@")), normalize(email))
