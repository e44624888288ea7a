"""Input validation queries for the credit and heart tables in a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from prepwright import report
from prepwright.operators.rules import violation_counts, find_violations
from prepwright.plans.credit import cleaning as credit
from prepwright.plans.heart import cleaning as heart
from prepwright.sources.datasets import CREDIT_APPLICATIONS, HEART_EXAMS


def input_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per rule violation and log the count for each rule, including zeros."""
    count_dfs, violation_dfs = [], []
    for dataset, cleaning_module in (
        (CREDIT_APPLICATIONS, credit),
        (HEART_EXAMS, heart),
    ):
        df = dataset.table(spark, data_dir)
        count_dfs.append(violation_counts(df, cleaning_module.input_rules()))
        violation_dfs.append(
            find_violations(df, dataset.row_id, cleaning_module.input_rules())
        )
    report.table("Rows that break each rule", reduce(DataFrame.unionByName, count_dfs))
    return reduce(DataFrame.unionByName, violation_dfs)
