"""Column functions: JVM-side expressions reused by the operators."""

from kabuline.functions.text import contains_any, count_contained, with_suffix, strip_suffix
from kabuline.functions.timecols import (
    epoch_ms_to_local,
    instant_to_local,
    local_date,
    years_before,
    day_start_instant,
)

__all__ = [
    "contains_any",
    "count_contained",
    "with_suffix",
    "strip_suffix",
    "epoch_ms_to_local",
    "instant_to_local",
    "local_date",
    "years_before",
    "day_start_instant",
]
