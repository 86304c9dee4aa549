"""Strict CSV line parsing.

Spark's CSV reader silently repairs bad quoting and applies one header to all files. Neither suits
till exports: malformed lines must be quarantined, and each file has its own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_TEXT_BEFORE_COMMA = rf'"?+((?<="){_QUOTED_TEXT}|[^,]*+)"?+,'


def split_fields(line: Column) -> Column:
    """Split a line into fields without their outer quotes; return null if quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_TEXT_BEFORE_COMMA), 1
    )
    return F.when(~line.contains('"'), F.split(line, ",", -1)).when(
        line.rlike(_LINE), fields
    )


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by `split_fields`."""
    return F.replace(field, F.lit('""'), F.lit('"'))
