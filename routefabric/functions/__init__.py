"""Column expressions shared by the operators."""

from routefabric.functions.columns import (
    aircraft_codes,
    normalized_country,
    typed_lit,
    usable_pair,
)

__all__ = [
    "aircraft_codes",
    "normalized_country",
    "typed_lit",
    "usable_pair",
]
