"""Strict splitting of CSV records.

Spark's CSV parser silently accepts malformed quoting, which can shift values into the wrong
columns. These expressions distinguish malformed records from well-formed ones.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dialect:
    """Escaping rules for quotes inside a quoted CSV field.

    ``quoted_text`` matches the content between the quotes. ``escape`` matches one escape sequence
    and captures the escaped character. All quantifiers are possessive, so matching takes linear
    time and constant stack space regardless of record length.
    """

    quoted_text: str
    escape: str

    def is_well_formed(self, record: Column) -> Column:
        """Check that each field is either fully quoted or free of quotes and commas."""
        return record.rlike(rf"(?s)\A{self._field}(?:,{self._field})*+\z")

    def split(self, record: Column) -> Column:
        """Split a record into fields, preserving quotes. Return null if it is malformed."""
        terminated = F.concat(record, F.lit(","))
        fields = F.regexp_extract_all(terminated, F.lit(f"(?s)({self._field}),"), 1)
        return F.when(self.is_well_formed(record), fields)

    def unquote(self, field: Column) -> Column:
        """Unquote and unescape a field from a well-formed record."""
        inner = field.substr(F.lit(2), F.length(field) - 2)
        unescaped = F.regexp_replace(inner, self.escape, "$1")
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    @property
    def _field(self) -> str:
        return f'(?:"{self.quoted_text}"|[^",]*+)'


BACKSLASH_QUOTES = Dialect(quoted_text=r'(?:[^"\\]++|\\.)*+', escape=r'\\(["\\])')
DOUBLED_QUOTES = Dialect(quoted_text=r'(?:[^"]++|"")*+', escape=r'"(")')
