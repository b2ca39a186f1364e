"""Column helpers: text cleaning, number parsing, rounding and formatting.

Every helper maps ``Column -> Column`` with built-in Spark functions, so
expressions stay inside whole-stage code generation.
"""

from sondeo.functions.text import (
    null_if,
    sentence_case,
    strip_accents,
    to_int,
    to_decimal,
    to_number,
    trim_ws,
)

__all__ = [
    "null_if", "sentence_case", "strip_accents", "to_int", "to_decimal", "to_number", "trim_ws",
    
    
]
