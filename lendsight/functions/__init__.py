"""Column expressions shared by the feature blocks and reports."""

from lendsight.functions.scalar import (
    age_days,
    age_weeks,
    array_stats,
    calendar_parts,
    daypart,
    daypart_label,
    decode_amount,
    decode_or_zero,
    mask_amount,
    month_start,
    net_payment,
    normal_quantile,
    recency_weight,
)

__all__ = [
    "age_days", "age_weeks", "array_stats", "calendar_parts", "daypart", "daypart_label", "decode_amount", "decode_or_zero",
    "mask_amount", "month_start", "net_payment", "normal_quantile", "recency_weight",
]
