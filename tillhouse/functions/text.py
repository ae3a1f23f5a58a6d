"""Normalize product names for comparison."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: Column | str) -> Column:
    """Collapse and trim whitespace and lowercase ASCII letters, leaving other characters as is."""
    trimmed = F.trim(F.regexp_replace(name, r"[ \t\r\n]+", " "))
    return F.translate(trimmed, ascii_uppercase, ascii_lowercase)
