"""Classification of logged activity labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels the conversion jobs count, compared exactly: no trimming, no case folding.
INTERACTION_LABELS = ("browse", "add_to_cart")
PURCHASE_LABELS = ("purchase",)

# Lower-cased labels recognised when case is ignored (purchase share).
FOLDED_INTERACTION_LABELS = ("browse", "add_to_cart", "addtocart")
FOLDED_PURCHASE_LABELS = ("purchase",)

INTERACTION = "interaction"
PURCHASE = "purchase"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_interaction(activity_type: Column | str = "activity_type") -> Column:
    """True for an exact interaction label; null labels give false."""
    return F.coalesce(_col(activity_type).isin(*INTERACTION_LABELS), F.lit(False))


def is_purchase(activity_type: Column | str = "activity_type") -> Column:
    """True for the exact purchase label; null labels give false."""
    return F.coalesce(_col(activity_type).isin(*PURCHASE_LABELS), F.lit(False))


def activity_class(activity_type: Column | str = "activity_type") -> Column:
    """'interaction', 'purchase', or null for every other label (null included)."""
    t = _col(activity_type)
    return (F.when(t.isin(*INTERACTION_LABELS), F.lit(INTERACTION))
            .when(t.isin(*PURCHASE_LABELS), F.lit(PURCHASE)))


def folded_activity_class(activity_type: Column | str = "activity_type") -> Column:
    """Like :func:`activity_class`, but ignoring case (no trimming)."""
    t = F.lower(_col(activity_type))
    return (F.when(t.isin(*FOLDED_INTERACTION_LABELS), F.lit(INTERACTION))
            .when(t.isin(*FOLDED_PURCHASE_LABELS), F.lit(PURCHASE)))


def label_variant_class(activity_type: Column | str = "activity_type") -> Column:
    """Profile class of a raw label: the exact classes, 'null', or the class its
    spelling would have once trimmed, lower-cased and stripped of spaces and
    underscores ('variant_interaction', 'variant_purchase'), else 'other'."""
    t = _col(activity_type)
    squeezed = F.regexp_replace(F.lower(F.regexp_replace(t, r"^\s+|\s+$", "")), "[ _]", "")
    return (F.when(t.isNull(), F.lit("null"))
            .when(t.isin(*INTERACTION_LABELS), F.lit(INTERACTION))
            .when(t.isin(*PURCHASE_LABELS), F.lit(PURCHASE))
            .when(squeezed.isin("browse", "addtocart"), F.lit("variant_interaction"))
            .when(squeezed == "purchase", F.lit("variant_purchase"))
            .otherwise(F.lit("other")))
