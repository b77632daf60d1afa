"""Data quality checks for rows that violate the model's constraints."""

from orderloom.integrity.checks import (
    check_enum,
    check_foreign_key,
    check_not_null,
    check_predicate,
    check_primary_key,
    check_return_quantity,
    check_type_bounds,
    check_unique,
    quality_scorecard,
)
from orderloom.integrity.dry_run import validate_recent_reviews

__all__ = [
    "check_enum",
    "check_foreign_key",
    "check_not_null",
    "check_predicate",
    "check_primary_key",
    "check_return_quantity",
    "check_type_bounds",
    "check_unique",
    "quality_scorecard",
    "validate_recent_reviews",
]
