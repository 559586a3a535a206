"""Field parsing for tab-separated lines.

A field that starts with a double quote may contain tabs, escapes quotes by doubling them and must
end at its closing quote. The patterns use possessive quantifiers, so matching is linear in the
line length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|(?!")[^\t]*+'
_WELL_QUOTED_LINE = rf"\A(?:{_FIELD})(?:\t(?:{_FIELD}))*+\z"
_NEXT_FIELD = rf"\G({_FIELD})\t"


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit("\t")), F.lit(_NEXT_FIELD), 1
    )
    return F.when(~line.contains('"'), F.split(line, "\t")).when(
        line.rlike(_WELL_QUOTED_LINE), F.transform(raw_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_field(field: Column, data_type: str) -> Column:
    """Parse a field as a string, bigint or boolean. Empty and invalid fields become null."""
    if data_type == "string":
        return F.nullif(field, F.lit(""))
    if data_type == "bigint":
        return F.when(field.rlike(r"\A-?\d++\z"), field.try_cast("bigint"))
    if data_type == "boolean":
        lowercased = F.lower(field)
        return F.when(lowercased == "true", True).when(lowercased == "false", False)
    raise ValueError(f"Fields of type {data_type} are not supported")
