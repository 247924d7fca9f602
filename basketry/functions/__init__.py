"""Column expressions shared by the operators."""

from basketry.functions.columns import (
    EVENT_WEIGHTS,
    HIGH_DISCOUNT,
    STANDARD_REMINDER,
    blank_as_null,
    campaign_flag,
    event_weight,
    known_products,
    normalized_kind,
    profile_product_ids,
)

__all__ = [
    "EVENT_WEIGHTS", "HIGH_DISCOUNT", "STANDARD_REMINDER", "blank_as_null",
    "campaign_flag", "event_weight", "known_products", "normalized_kind",
    "profile_product_ids",
]
