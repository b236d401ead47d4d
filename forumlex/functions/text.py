"""Small text helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space and all control characters below it. Does not include the non-breaking space.
_TRIM_CHARACTERS = "".join(map(chr, range(0x21)))


def trim(text: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020; ``F.trim`` removes only spaces."""
    text = F.col(text) if isinstance(text, str) else text
    # Trimming by a character set decodes the whole string, so check the first and last bytes first.
    is_trimmed = (text >= "!") & (F.substring(text.cast("binary"), -1, 1) > F.lit(b" "))
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(_TRIM_CHARACTERS)))


def empty_as_null(text: Column | str) -> Column:
    """Convert empty strings to null, since CSV cannot distinguish them from missing values."""
    return F.nullif(text, F.lit(""))


def has_content(text: Column) -> Column:
    """Check whether the text is non-empty after trimming."""
    return text.rlike(r"[^\x00-\x20]")
