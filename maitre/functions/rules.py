"""Build violation code columns from validation rules.

Each rule maps a code to its violation condition, given as a Column or a SQL expression. A condition
that evaluates to null is not a violation, so null values pass every comparison.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, expr, when

Rules = Mapping[str, Column | str]


def first_violation(rules: Rules, otherwise: Column | str | None = None) -> Column:
    """Return the code of the first rule a row violates, or ``otherwise`` if all rules pass."""
    (first_code, first_condition), *remaining_rules = rules.items()
    violation_code = when(_to_column(first_condition), first_code)
    for code, condition in remaining_rules:
        violation_code = violation_code.when(_to_column(condition), code)
    return violation_code.otherwise(otherwise)


def all_violations(rules: Rules) -> Column:
    """Return an array with the code of every rule a row violates."""
    codes = [when(_to_column(condition), code) for code, condition in rules.items()]
    return array_compact(array(*codes))


def _to_column(condition: Column | str) -> Column:
    return expr(condition) if isinstance(condition, str) else condition
