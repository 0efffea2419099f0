"""Split text into tokens and words. Null text produces an empty array."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from twinsift.settings import MIN_TOKEN_LENGTH

# A token consists of ASCII letters, digits and underscores.
TOKEN_CHARACTER = r"\w"
# A word consists of any characters except Unicode whitespace and the four information separators.
WORD_CHARACTER = r"(?U)[^\s\x1c-\x1f]"


def _extract_tokens(text: Column | str, char_class: str, min_length: int = 1) -> Column:
    pattern = f"{char_class}{{{max(min_length, 1)},}}"
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 0)


def tokens(text: Column | str, min_length: int = MIN_TOKEN_LENGTH) -> Column:
    """Split text into lowercase tokens, preserving order and duplicates."""
    return _extract_tokens(text, TOKEN_CHARACTER, min_length)


def distinct_tokens(text: Column | str) -> Column:
    """Return the distinct tokens in the text."""
    return F.array_distinct(tokens(text))


def words(text: Column | str) -> Column:
    """Split text on whitespace into distinct lowercase words, keeping punctuation."""
    return F.array_distinct(_extract_tokens(text, WORD_CHARACTER))


def codes(strings: Column | str) -> Column:
    """Convert a set of strings to sorted 64-bit hash codes, which are cheaper to shuffle and compare.

    Two different strings collide with probability 2 ** -64, so hashing effectively preserves the distances
    between sets.
    """
    return F.sort_array(
        F.array_distinct(F.transform(strings, lambda string: F.xxhash64(string)))
    )


def token_codes(text: Column | str, min_length: int = MIN_TOKEN_LENGTH) -> Column:
    """Return the text's token set, hashed with :func:`codes`."""
    return codes(tokens(text, min_length))


def word_codes(text: Column | str) -> Column:
    """Return the text's word set, hashed with :func:`codes`."""
    return codes(_extract_tokens(text, WORD_CHARACTER))
