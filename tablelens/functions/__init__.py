"""Column expressions shared by the operators and analyses."""

from tablelens.functions.expressions import (
    add_days,
    contains_flag,
    level_order,
    name_key,
    ordered_level,
    ratio,
    round_half_even,
    round_half_up,
)

__all__ = [
    "add_days",
    "contains_flag",
    "level_order",
    "name_key",
    "ordered_level",
    "ratio",
    "round_half_even",
    "round_half_up",
]
