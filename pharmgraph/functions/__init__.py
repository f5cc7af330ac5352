"""Column helpers shared by the operators."""

from pharmgraph.functions.columns import (
    MISSING_MARKERS,
    first_per_key,
    is_missing,
    let,
    null_if_empty,
    null_if_missing,
    stable_key,
    valid_id,
)

__all__ = [
    "MISSING_MARKERS",
    "first_per_key",
    "is_missing",
    "let",
    "null_if_empty",
    "null_if_missing",
    "stable_key",
    "valid_id",
]
