"""Row-level validation that reports which rule was violated."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_violation(rules: Mapping[str, Column | str]) -> Column:
    """Return the label of the first true condition (a Column or SQL string), or null."""
    cases = [
        (F.expr(c) if isinstance(c, str) else c, label) for label, c in rules.items()
    ]
    violation = F.when(*cases[0])
    for condition, label in cases[1:]:
        violation = violation.when(condition, label)
    return violation
