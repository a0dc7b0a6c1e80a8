"""Column expressions shared by the operators.

Every function here returns a built-in Spark ``Column``, so it stays inside
whole-stage code generation and runs on the executors.
"""

from tillroll.functions.dates import (
    strict_iso_date,
    trimmed_blank,
)
from tillroll.functions.geo import (
    REGION_BOX,
    box_point,
    round_half_even,
    unit_hash,
)
from tillroll.functions.money import line_revenue, money, money_to_double
from tillroll.functions.text import number_label, over_length

__all__ = [
    "REGION_BOX",
    "box_point",
    "line_revenue",
    "money",
    "money_to_double",
    "number_label",
    "over_length",
    "round_half_even",
    "strict_iso_date",
    "trimmed_blank",
    "unit_hash",
]
