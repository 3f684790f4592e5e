"""Column expressions over the text-valued mission-record columns.

All functions return ``pyspark.sql.Column`` expressions built from Spark's
built-in functions, so they run inside whole-stage codegen and never call
Python per row.
"""

from sortiekit.functions.numbers import decimal_number, is_decimal_number, raw_weight
from sortiekit.functions.coordinates import (
    coordinate_cell,
    coordinate_quality,
    has_coordinates,
    is_present,
)

__all__ = [
    "decimal_number", "is_decimal_number", "raw_weight", "coordinate_cell",
    "coordinate_quality", "has_coordinates", "is_present",
    
]
