"""Column expressions shared by the operators."""

from skysift.functions.columns import (
    class_code_fixed,
    color_columns,
    is_number,
    is_present,
    seeded_uniform,
)

__all__ = [
    "class_code_fixed",
    "color_columns",
    "is_number",
    "is_present",
    "seeded_uniform",
]
