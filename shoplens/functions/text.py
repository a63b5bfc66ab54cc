"""Text normalisation of labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_normal_form(label: Column | str) -> Column:
    """Outer white space removed, inner white-space runs made one space, and
    lower-cased with Unicode rules.  Accents and entities are kept as they are."""
    c = F.col(label) if isinstance(label, str) else label
    squeezed = F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " ")
    return F.lower(squeezed)
