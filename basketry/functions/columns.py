"""Scalar column expressions: all built-in Spark functions, no Python per row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Affinity weight of each event type; any other value, NULL or another casing,
# weighs 0.
EVENT_WEIGHTS = {"view": 1, "cart": 3, "purchase": 5}

# Recovery campaign labels.
HIGH_DISCOUNT = "High_Discount"
STANDARD_REMINDER = "Standard_Reminder"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_as_null(c: str | Column) -> Column:
    """An empty string becomes NULL; every other value, spaces included, stays."""
    return F.nullif(_col(c).cast("string"), F.lit(""))


def event_weight(event_type: str | Column = "event_type",
                 weights: dict[str, int] | None = None) -> Column:
    """Exact, case-sensitive weight lookup; unknown types and NULL weigh 0."""
    weights = EVENT_WEIGHTS if weights is None else weights
    expr = None
    for name, w in weights.items():
        cond = _col(event_type) == F.lit(name)
        expr = F.when(cond, F.lit(int(w))) if expr is None else expr.when(cond, F.lit(int(w)))
    if expr is None:
        return F.lit(0)
    return expr.otherwise(F.lit(0)).cast("int")


def normalized_kind(kind: str | Column = "kind") -> Column:
    """Request kinds compare after trimming spaces and lower-casing."""
    return F.lower(F.trim(_col(kind)))


def known_products(top_products: str | Column = "top_products") -> Column:
    """A stored product list with NULL lists read as empty and NULL ids dropped."""
    entries = F.coalesce(_col(top_products),
                         F.array().cast("array<struct<product_id:string,score:bigint>>"))
    return F.filter(entries, lambda e: e["product_id"].isNotNull())


def profile_product_ids(top_products: str | Column = "top_products") -> Column:
    """The non-NULL product ids of a stored list, in stored order."""
    return F.transform(known_products(top_products), lambda e: e["product_id"])


def campaign_flag(in_profile: Column) -> Column:
    """High discount when the product is among the user's top products."""
    return F.when(in_profile, F.lit(HIGH_DISCOUNT)).otherwise(F.lit(STANDARD_REMINDER))
