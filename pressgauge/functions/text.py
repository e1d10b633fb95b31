"""Word tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit, lower, regexp_extract_all, size

# A word is a sequence of letters (with their combining marks), digits and underscores. An apostrophe or
# period between two letters or two digits is part of the word, as is a comma between two digits.
_LETTERS = r"\p{L}+\p{M}*(?:['’.](?=\p{L}))?"
_DIGITS = r"\p{N}+(?:['’.,](?=\p{N}))?"

# The first alternative is only a fast path for the most common case. The quantifier is possessive so that
# a word of any length matches in constant stack space.
WORD_PATTERN = rf"[a-z]+(?= )|(?:{_LETTERS}|{_DIGITS}|_)++"

# Typical word count of an article's lead paragraph.
LEAD_WORDS = 40


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words, preserving order and duplicates. Return null for null input."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def has_non_digit(word_column: str) -> Column:
    """Return whether a word contains a character other than 0-9: false for ``2024``, true for ``3.5`` and ``q3``."""
    return col(word_column).rlike("[^0-9]")


def length_weight(words_column: str) -> Column:
    """Return the length-normalized model weight per word: 1, scaled down for texts longer than :data:`LEAD_WORDS`."""
    return LEAD_WORDS / greatest(size(words_column), lit(LEAD_WORDS))
