"""Splitting raw feed lines into fields.

Two conventions exist in the feeds:

* plain comma splitting, where quotes mean nothing (activity and sales feeds);
* quoted CSV records, where a field may be enclosed in double quotes, commas inside
  quotes are text and a doubled quote stands for one quote (catalog feed).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def comma_fields(line: Column | str = "line") -> Column:
    """Split at every comma, keeping empty fields (``'a,,'`` gives 3 fields)."""
    return F.split(_col(line), ",", -1)


def comma_fields_trimmed(line: Column | str = "line") -> Column:
    """Split at every comma after dropping trailing empty fields, the way a Java
    ``String.split`` does (``'1,u1,,'`` gives 2 fields)."""
    return F.split(F.regexp_replace(_col(line), r",+\z", ""), ",", -1)


def field(fields: Column, position: int) -> Column:
    """Field at a 1-based position, or null when the line is shorter."""
    return F.get(fields, position - 1)


# One CSV field: a quoted field that is followed by a comma or the end of the line,
# else any run of non-commas.  The look-behind anchors every match at the start of
# the line or right after a separating comma.
# Possessive repeats never go back, so a long field takes no stack.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
CSV_FIELD_PATTERN = r'(?<![^,])(' + _QUOTED + r'(?=,|\z)|[^,]*)'
_QUOTED_WHOLE = r'^"([^"]*+(?:""[^"]*+)*+)"\z'


def csv_tokens(line: Column | str = "line") -> Column:
    """Raw tokens of a quoted CSV record, quotes still in place."""
    return F.regexp_extract_all(_col(line), F.lit(CSV_FIELD_PATTERN), 1)


def csv_unquote(token: Column) -> Column:
    """Value of one CSV token: enclosing quotes removed and doubled quotes undone."""
    inner = F.regexp_extract(token, _QUOTED_WHOLE, 1)
    return F.when(token.rlike(_QUOTED_WHOLE), F.replace(inner, F.lit('""'), F.lit('"'))) \
        .otherwise(token)


def csv_fields(line: Column | str = "line") -> Column:
    """Values of a quoted CSV record as an array of strings."""
    return F.transform(csv_tokens(line), csv_unquote)
