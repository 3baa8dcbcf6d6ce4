"""Text normalization. Trimming removes only leading and trailing spaces (U+0020), not tabs or line breaks."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, nullif, trim, upper


def normalize_lower(text: Column | str) -> Column:
    """Trim and lowercase ``text``. This is the canonical form of categories and email addresses."""
    return lower(trim(text))


def normalize_upper(text: Column | str) -> Column:
    """Trim and uppercase ``text``. This is the canonical form of countries, symbols and currencies."""
    return upper(trim(text))


def blank_to_null(text: Column | str) -> Column:
    """Trim ``text`` and convert empty strings to null."""
    return nullif(trim(text), lit(""))
