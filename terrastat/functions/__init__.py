"""Column-level functions (parsing, folding, code helpers)."""

from terrastat.functions.values import (
    departement_of,
    first_comma_to_point,
    fold_label,
    format_fr,
    parse_leading_number,
    parse_value,
    value_problem,
)

__all__ = [
    "departement_of",
    "first_comma_to_point",
    "fold_label",
    "format_fr",
    "parse_leading_number",
    "parse_value",
    "value_problem",
]
