"""Normalization of user-entered text. Case conversion is ASCII-only, so it is locale-independent."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, carriage return and line feed.
PADDING_CHARS = " \t\r\n"
# The padding characters plus the non-breaking space.
WHITESPACE_CHARS = PADDING_CHARS + "\u00a0"


def is_blank(text: Column) -> Column:
    """Check whether a string is empty or contains only ``PADDING_CHARS``."""
    return F.btrim(text, F.lit(PADDING_CHARS)) == ""


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.when(_is_ascii(text), F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.when(_is_ascii(text), F.upper(text)).otherwise(
        F.translate(text, ascii_lowercase, ascii_uppercase)
    )


def trim_to_null(text: Column, trim_chars: str = WHITESPACE_CHARS) -> Column:
    """Trim ``trim_chars`` from both ends of a string, returning null if the result is empty."""
    return F.nullif(F.btrim(text, F.lit(trim_chars)), F.lit(""))


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace with a single space."""
    return F.regexp_replace(text, f"[{WHITESPACE_CHARS}]+", " ")


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an email address for comparison."""
    return trim_to_null(ascii_lower(email), PADDING_CHARS)


def _is_ascii(text: Column) -> Column:
    """Check for ASCII-only text, where the much faster ``lower``/``upper`` replace ``translate``."""
    return F.octet_length(text) == F.length(text)
