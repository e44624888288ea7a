"""Classification metrics as aggregations, so one pass evaluates any number of runs and models.

Inputs have the columns ``label``, ``prediction`` (any integers) and ``score`` (higher favors
class 1). Results have one row, or one set of rows, per ``by`` group. If ``row_id`` is given,
duplicate rows are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    isnan,
    lit,
    struct,
    try_divide,
    when,
)

from prepwright.functions.numbers import magnitude_bucket
from prepwright.operators.dedupe import (
    keep_first,
    count_distinct_ids,
    deduplicate_by_id,
)
from prepwright.operators.joins import broadcast_if_small
from prepwright.operators.ranking import sum_before, with_partition_row_numbers
from prepwright.workspace import checkpoint

AUC_BUCKET_BITS = 10


def filter_evaluable(predictions: DataFrame) -> DataFrame:
    """Return the rows where both label and prediction are non-null."""
    return predictions.filter(col("label").isNotNull() & col("prediction").isNotNull())


def _with_counts(
    df: DataFrame, columns: Sequence[str], row_id: str | None
) -> DataFrame:
    return (
        count_distinct_ids(df, row_id, columns)
        if row_id
        else df.withColumn("n", lit(1))
    )


def _count_where(condition: Column) -> Column:
    return F.sum(when(condition, col("n")).otherwise(0))


def accuracy(
    predictions: DataFrame, by: Sequence[str], row_id: str | None = None
) -> DataFrame:
    """Compute ``n``, ``n_correct`` and ``accuracy`` for each group."""
    flagged_df = filter_evaluable(predictions).withColumn(
        "is_right", col("label") == col("prediction")
    )
    n = F.sum("n")
    n_correct = _count_where(col("is_right"))
    return (
        _with_counts(flagged_df, [*by, "is_right"], row_id)
        .groupBy(*by)
        .agg(
            n.alias("n"),
            n_correct.alias("n_correct"),
            try_divide(n_correct, n).alias("accuracy"),
        )
    )


def confusion_matrix(
    predictions: DataFrame, by: Sequence[str], row_id: str | None = None
) -> DataFrame:
    """Return the count ``n`` of each observed (label, prediction) pair."""
    group_cols = [*by, "label", "prediction"]
    return (
        _with_counts(filter_evaluable(predictions), group_cols, row_id)
        .groupBy(*group_cols)
        .agg(F.sum("n").alias("n"))
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _per_class_metrics(
    predictions: DataFrame, by: Sequence[str], row_id: str | None
) -> DataFrame:
    """Compute ``precision``, ``recall``, ``f1``, ``support`` and ``hits`` for each ``class``."""
    label = col("label")
    prediction = col("prediction")
    support = _count_where(label == col("class"))
    n_predicted = _count_where(prediction == col("class"))
    true_positives = _count_where(label == prediction)
    return (
        confusion_matrix(predictions, by, row_id)
        .withColumn("class", explode(array_distinct(array(label, prediction))))
        .groupBy(*by, "class")
        .agg(
            _safe_divide(true_positives, n_predicted).alias("precision"),
            _safe_divide(true_positives, support).alias("recall"),
            _safe_divide(2 * true_positives, support + n_predicted).alias("f1"),
            support.alias("support"),
            true_positives.alias("hits"),
        )
    )


def _support_weighted_mean(metric: str) -> Column:
    return try_divide(F.sum(col(metric) * col("support")), F.sum("support"))


def accuracy_and_f1(
    predictions: DataFrame, by: Sequence[str], row_id: str | None = None
) -> DataFrame:
    """Compute ``n``, ``accuracy`` and ``weighted_f1`` (per-class F1 weighted by support)."""
    return (
        _per_class_metrics(predictions, by, row_id)
        .groupBy(*by)
        .agg(
            F.sum("support").alias("n"),
            try_divide(F.sum("hits"), F.sum("support")).alias("accuracy"),
            _support_weighted_mean("f1").alias("weighted_f1"),
        )
    )


def classification_report(
    predictions: DataFrame, by: Sequence[str], row_id: str | None = None
) -> DataFrame:
    """Return one ``entry`` per class, plus "accuracy", "macro avg" and "weighted avg" entries."""
    metrics = ("precision", "recall", "f1")
    per_class_df = checkpoint(_per_class_metrics(predictions, by, row_id))
    total_support = F.sum("support")

    def build_entry(name: str, values: Sequence[Column]) -> Column:
        metric_cols = [value.alias(metric) for value, metric in zip(values, metrics)]
        return struct(
            lit(name).alias("entry"), *metric_cols, total_support.alias("support")
        )

    null_metric = lit(None).cast("double")
    summaries = array(
        build_entry(
            "accuracy",
            [null_metric, null_metric, try_divide(F.sum("hits"), total_support)],
        ),
        build_entry("macro avg", [avg(metric) for metric in metrics]),
        build_entry(
            "weighted avg", [_support_weighted_mean(metric) for metric in metrics]
        ),
    )
    summary_df = (
        per_class_df.groupBy(*by)
        .agg(summaries.alias("entries"))
        .select(*by, inline("entries"))
    )
    return per_class_df.select(
        *by, col("class").cast("string").alias("entry"), *metrics, "support"
    ).unionByName(summary_df)


def _filter_valid_scores(predictions: DataFrame) -> DataFrame:
    score = col("score")
    return predictions.filter(
        col("label").isin(0, 1) & score.isNotNull() & ~isnan(score)
    )


def _merge_score_buckets(
    buckets_df: DataFrame, by: Sequence[str], order_by: str, *extra_aggs: Column
) -> DataFrame:
    """Merge ascending score buckets, accumulating the Mann-Whitney U statistic in ``wins``.

    Each bucket contributes its own ``wins``, plus one for every pair of a positive in that bucket
    and a negative in a lower bucket.
    """
    negatives_below = sum_before(
        col("negatives"), Window.partitionBy(*by).orderBy(order_by)
    )
    return (
        buckets_df.withColumn(
            "wins", col("wins") + col("positives").cast("double") * negatives_below
        )
        .groupBy(*by)
        .agg(
            *[F.sum(name).alias(name) for name in ("positives", "negatives", "wins")],
            *extra_aggs
        )
    )


def _total_pair_count() -> Column:
    return col("positives").cast("double") * col("negatives")


def _auc_from_totals(
    totals_df: DataFrame, by: Sequence[str], *extra_cols: Column
) -> DataFrame:
    auc = try_divide(col("wins"), _total_pair_count()).alias("auc")
    return totals_df.select(
        *by, "positives", col("negatives").cast("bigint"), auc, *extra_cols
    )


def roc_auc(
    predictions: DataFrame, by: Sequence[str], row_id: str, deduplicate: bool = True
) -> DataFrame:
    """Compute the exact ROC AUC, counting ties as half. The AUC is null if a class is absent.

    Deduplicated rows are range-partitioned by score; including the id in the sort key spreads a
    very frequent score across partitions. Each task sorts its partition and emits one row per
    group. If ids are unique within each group, set ``deduplicate`` to False to avoid a shuffle.

    Each negative is emitted twice, sorting before and after the positives with the same score.
    The number of negative rows before a positive is then twice its ``wins``, including ties.
    """
    tiebreakers = when(col("label") == 1, lit([1])).otherwise(lit([0, 2]))
    scored_df = _filter_valid_scores(predictions)
    distinct_df = (
        deduplicate_by_id(scored_df, row_id, [*by, "label", "score"])
        if deduplicate
        else scored_df
    )
    exploded_df = distinct_df.select(
        *by, "score", explode(tiebreakers).alias("turn"), row_id
    )
    ranked_df = with_partition_row_numbers(exploded_df.orderBy(*exploded_df.columns))

    positives = count_if(col("turn") == 1)
    positive_rank_sum = F.sum(when(col("turn") == 1, col("_serial")).otherwise(0))
    negatives_before = (
        positive_rank_sum
        - positives * F.min("_serial")
        - positives * (positives - 1) / 2
    )
    partition_totals_df = ranked_df.groupBy(*by, "_slice").agg(
        positives.alias("positives"),
        (count_if(col("turn") != 1) / 2).alias("negatives"),
        (negatives_before / 2).alias("wins"),
    )
    return _auc_from_totals(_merge_score_buckets(partition_totals_df, by, "_slice"), by)


def estimated_roc_auc(
    predictions: DataFrame, by: Sequence[str], row_id: str, tolerance: float = 0.005
) -> DataFrame:
    """Estimate the ROC AUC to within ``tolerance`` from a histogram of the scores.

    Only pairs within a bucket of multiple distinct scores can be misordered, which bounds the
    error. Groups whose error bound exceeds ``tolerance`` fall back to the exact computation.
    """
    scored_df = _filter_valid_scores(predictions)
    bucket = magnitude_bucket(col("score"), AUC_BUCKET_BITS).alias("bucket")
    buckets_df = (
        deduplicate_by_id(scored_df, row_id, [*by, "label", "score"])
        .groupBy(*by, bucket)
        .agg(
            count_if(col("label") == 1).alias("positives"),
            count_if(col("label") == 0).alias("negatives"),
            (F.min("score") < F.max("score")).alias("mixed"),
        )
        .withColumns(
            {
                "wins": _total_pair_count() / 2,
                "doubt": when(col("mixed"), _total_pair_count() / 2),
            }
        )
    )
    totals_df = _merge_score_buckets(
        buckets_df, by, "bucket", F.sum("doubt").alias("doubt")
    )
    exceeds_tolerance = coalesce(
        col("doubt") > tolerance * _total_pair_count(), lit(False)
    )
    estimates_df = checkpoint(
        _auc_from_totals(totals_df, by, exceeds_tolerance.alias("crowded"))
    )
    within_tolerance_df = estimates_df.filter(~col("crowded")).drop("crowded")
    fallback_keys_df = estimates_df.filter("crowded").select(
        struct(*by).alias("_group")
    )
    if fallback_keys_df.isEmpty():
        return within_tolerance_df
    fallback_df = scored_df.join(
        broadcast_if_small(fallback_keys_df), struct(*by) == col("_group"), "left_semi"
    )
    return within_tolerance_df.unionByName(roc_auc(fallback_df, by, row_id))


def select_best_per_group(
    metrics_df: DataFrame,
    by: Sequence[str],
    name_col: str,
    metric_col: str,
    preference: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the highest ``metric_col`` per group, with the group's ``n_candidates``.

    Rows with a missing metric are excluded. Ties are broken by the position of ``name_col`` in
    ``preference``; unlisted names come last, in bytewise order.
    """
    preference_rank = array_position(
        lit(list(preference)).cast("array<string>"), col(name_col)
    )
    sort_keys = [-col(metric_col), preference_rank == 0, preference_rank, name_col]
    return keep_first(
        metrics_df.dropna(subset=[metric_col]), by, sort_keys, n_candidates=count("*")
    )
