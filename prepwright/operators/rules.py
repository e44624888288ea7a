"""Row validation against named rules. Each rule is a condition that is true for *invalid* rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, explode, when

from prepwright.functions.numbers import nan_to_null
from prepwright.operators.columns import Bounds


def out_of_bounds(column: str, bounds: Bounds) -> Column:
    """Build a rule that flags values outside ``bounds``. Missing values and bounds are ignored."""
    value, (lower, upper) = nan_to_null(column), bounds
    return (value < lower) | (value > upper)


def find_violations(
    df: DataFrame, row_id: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Return the ``rule`` and ``row_id`` of each violation, using a single scan."""
    violated_rules = array(
        *[when(condition, name) for name, condition in rules.items()]
    )
    exploded_df = df.select(
        explode(violated_rules).alias("rule"), col(row_id).alias("row_id")
    )
    return exploded_df.dropna(subset=["rule"])


def violation_counts(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return the violation count ``n`` for each ``rule``, including rules with no violations."""
    counts = [count_if(condition).alias(name) for name, condition in rules.items()]
    return df.agg(*counts).unpivot([], list(rules), "rule", "n")


def enforce_rules(df: DataFrame, rules: Mapping[str, Column]) -> None:
    """Raise ``ValueError`` with the violated rules and their counts if any row is invalid."""
    violations = dict(violation_counts(df, rules).filter(col("n") > 0).collect())
    if violations:
        raise ValueError(f"Rows break these rules: {violations}")
