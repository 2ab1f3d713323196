"""Validation, normalization and strict parsing of text entered by clients and authors."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, translate, trim, when

DIFFICULTY_TAGS = ("easy", "medium", "hard")


def all_non_empty(*columns: str) -> Column:
    """Return a filter for rows where none of the given columns is null or empty."""
    return expr(" AND ".join(f"`{name}` <> ''" for name in columns))


def is_null_or_empty(column: str) -> Column:
    """Return whether the column is null or empty. The result is never null."""
    return expr(f"`{column}` IS NULL OR `{column}` = ''")


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters. Non-ASCII letters are unchanged."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def parse_option_number(text: Column | str) -> Column:
    """Convert an option letter to its number (A is 1, B is 2, ...), or null if the text isn't a single letter."""
    letter = normalize_text(text)
    return when(letter.rlike(r"\A[a-z]\z"), F.ascii(letter) - (ord("a") - 1))


def normalize_difficulty(tag: Column | str) -> Column:
    """Normalize the tag to easy, medium or hard, or null if it is unrecognized."""
    normalized = normalize_text(tag)
    return when(normalized.isin(*DIFFICULTY_TAGS), normalized)


def to_flag(text: Column) -> Column:
    """Parse ``true``/``1`` and ``false``/``0`` as booleans. Anything else becomes null."""
    return when(text.isin("true", "1"), True).when(text.isin("false", "0"), False)


def to_int(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 32-bit integer. Anything else becomes null."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("int"))
