"""Text cleaning for scraped fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs, no-break spaces
    and inner spaces are kept, as scraped."""
    return F.trim(c)


def blank_to_null(c: Column) -> Column:
    """Turn the empty string into NULL."""
    return F.nullif(c, F.lit(""))


def clean_text(c: Column) -> Column:
    """Trimmed text with blanks as NULL, the treatment of optional fields."""
    return blank_to_null(trim_spaces(c))
