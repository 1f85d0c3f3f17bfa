"""Column expressions. Every function returns a ``Column`` built from Spark's
built-in functions, so it stays inside whole-stage code generation."""

from climgrid.functions.grid import (
    PRESSURE_VARIABLES, SURFACE_VARIABLES, contour_band, date_of, display_units,
    index_to_month, month_index, unpack, usable, usable_or_null, wrap_longitude,
)
from climgrid.functions.text import normalize_name, parse_amount, same_first_char

__all__ = [
    "PRESSURE_VARIABLES", "SURFACE_VARIABLES", "contour_band", "date_of", "display_units", "index_to_month",
    "month_index", "normalize_name", "parse_amount", "same_first_char", "unpack", "usable", "usable_or_null",
    "wrap_longitude",
]
