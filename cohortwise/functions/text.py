"""Tokenization and keyword search for review text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common English words excluded from word frequency counts.
STOP_WORDS = "a and are but for have i in is it my not of on that the they this to very was with".split()

# Two or more Unicode letters, numbers or underscores; Java's \w only matches ASCII.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"
DIGITS_ONLY = r"\A\p{Nd}++\z"


def word_count(text: Column) -> Column:
    """Count tokens split on runs of ASCII whitespace, including empty leading and trailing ones."""
    return F.regexp_count(text, F.lit(r"\s+")) + 1


def words(text: Column) -> Column:
    """Tokenize the text into lowercase words, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def is_content_word(word: Column) -> Column:
    """Check whether a word is neither a stop word nor all digits."""
    return ~word.isin(STOP_WORDS) & ~word.rlike(DIGITS_ONLY)


def contains_keyword(text: Column, keyword: str) -> Column:
    """Check whether the text contains the keyword as a literal substring, ignoring case."""
    return F.lower(text).contains(F.lower(F.lit(keyword)))
