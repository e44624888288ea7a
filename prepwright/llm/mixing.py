"""Source mixing with weights that vary over training, using only Spark built-in functions."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count,
    count_if,
    element_at,
    forall,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from prepwright.functions.draws import SEED, shuffle_key
from prepwright.llm.columns import pack_row, row_hash, unpack_row
from prepwright.operators.joins import GroupLookup, broadcast_if_small
from prepwright.operators.ranking import (
    add_global_row_numbers,
    add_group_row_numbers,
    running_totals,
    sum_before,
)
from prepwright.workspace import checkpoint


def assign_schedules_round_robin(
    docs: DataFrame, cycle: Sequence[Sequence[float]], *, source: str = "source"
) -> DataFrame:
    """Assign the schedules in ``cycle`` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select(col(source).alias("source")).distinct()
    numbered = add_global_row_numbers(sources, [asc_nulls_last("source")], "number")
    schedules = lit([[float(weight) for weight in schedule] for schedule in cycle])
    schedule_index = ((col("number") - 1) % len(cycle)).cast("int")
    return numbered.select("source", get(schedules, schedule_index).alias("weights"))


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
    seed: int = SEED,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and each row's training ``positions``.

    Sizes are word counts, split on ASCII whitespace. ``schedules`` gives each ``source`` its
    ``weights`` at evenly spaced points in training, linearly interpolated. The budget,
    ``budget_share`` of all words, is allocated to sources in proportion to their schedule
    integrals. Each target is capped at ``max_epochs`` times the source size, and the excess is
    redistributed to the other sources in the same way.

    Each source's documents are read in a seeded order that repeats every epoch. Its cumulative
    word quota grows with its schedule integral until it reaches the target. A document's position,
    from 0 to 1, is the point at which the quota reaches the document's midpoint. Documents are
    never split, so a source misses its target by at most half a document.

    Null and blank texts have size 0 and no positions. Null is a valid source and a valid id.
    A source without a schedule has target 0. Every row gets its own positions, including duplicate
    rows and ids. Raises ``ValueError`` for negative or missing weights, or if a source has
    multiple schedules.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1."
        )
    key = struct(col(doc_id).alias("id"), lit(0).cast("bigint").alias("copy"))
    n_words = coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )
    packed = _with_unique_keys(
        pack_row(docs, key=key, source=col(source), size=n_words)
    )
    sort_key = shuffle_key("key", "mix", seed).alias("draw")
    sizes = checkpoint(packed.select("key", "source", "size", sort_key))

    source_targets = _compute_source_targets(sizes, schedules, budget_share, max_epochs)
    offsets = running_totals(
        sizes, col("size"), by=["source"], order_by=["draw", "key"]
    )
    midpoints = transform(
        sequence(lit(0), lit(max_epochs - 1)),
        lambda epoch: epoch * col("source_size") + col("before") + col("size") / 2,
    )
    selected = F.filter(
        midpoints, lambda mid: (mid < col("target")) & (col("size") > 0)
    )
    areas = transform(selected, lambda mid: mid / col("target") * col("weight"))
    positions = transform(areas, _invert_schedule_integral).alias("positions")
    plan = source_targets.attach(offsets, "source", "draw")
    plan = plan.select("key", "size", "source_size", "target", positions)
    planned = packed.select("row", "key").join(plan, "key")
    return unpack_row(planned, **{name: col(name) for name in plan.columns[1:]})


def build_training_mix(plan: DataFrame, *, doc_id: str = "doc_id") -> DataFrame:
    """Explode a ``plan_mix`` result into one row per 0-based ``epoch``, sorted by ``position``.

    The sort uses range partitioning, so files written from the result are in training order.
    Ties are broken by id.
    """
    position_cols = posexplode("positions").alias("epoch", "position")
    exploded = (
        plan.drop("epoch", "position").select("*", position_cols).drop("positions")
    )
    return exploded.orderBy("position", doc_id)


def with_storage_order(mix: DataFrame) -> DataFrame:
    """Add ``sequence``, the 0-based row index across the Parquet files of one sorted write.

    Spark does not preserve file order on read, so this recovers the order of a stored mix.
    ``sequence`` is null for rows that are not read directly from Parquet files.
    """
    try:
        metadata = mix.metadataColumn("_metadata")
        packed = pack_row(mix, file=metadata["file_path"], index=metadata["row_index"])
    except AnalysisException:
        return mix.withColumn("sequence", lit(None).cast("bigint"))
    part_number = regexp_extract("file", r"/part-(\d+)[^/]*\z", 1).try_cast("bigint")
    row_counts = packed.groupBy("file").agg((F.max("index") + 1).alias("rows"))
    file_offset = sum_before(col("rows"), Window.orderBy(part_number, "file")).alias(
        "before"
    )
    with_offsets = packed.join(
        broadcast_if_small(row_counts.select("file", file_offset)), "file"
    )
    return unpack_row(with_offsets, sequence=col("before") + col("index"))


def _with_unique_keys(df: DataFrame) -> DataFrame:
    """Make keys unique by numbering rows with the same id in ``key.copy``, ordered by content hash.

    Only rows with duplicate ids are checkpointed, and hot ids are numbered across many tasks.
    """
    dup_keys = broadcast_if_small(
        df.groupBy("key").count().filter("count > 1").select("key")
    )
    if not dup_keys.count():
        return df
    # Checkpoint so that task retries break ties between identical rows consistently.
    tiebreakers = {"content": row_hash(), "serial": monotonically_increasing_id()}
    dup_rows = checkpoint(
        df.join(dup_keys, "key", "left_semi").withColumns(tiebreakers)
    )
    ranked = add_group_row_numbers(
        dup_rows.select("key", *tiebreakers), by=["key"], order_by=list(tiebreakers)
    )
    keys = ranked.select(
        "serial", col("key").withField("copy", col("position")).alias("key")
    )
    rekeyed = dup_rows.drop("key").join(keys, "serial").select(*df.columns)
    return df.join(dup_keys, "key", "left_anti").unionByName(rekeyed)


def _compute_source_targets(
    sizes: DataFrame, schedules: DataFrame, budget_share: float, max_epochs: int
) -> GroupLookup:
    """Compute each source's size, integrated schedule and target word count."""
    totals = sizes.groupBy("source").agg(
        count("*").alias("group_rows"), F.sum("size").alias("source_size")
    )
    join_condition = col("source").eqNullSafe(col("scheduled"))
    sources = totals.join(_integrate_schedules(schedules), join_condition, "left").drop(
        "scheduled"
    )
    sources = checkpoint(sources.fillna(0.0, ["weight"]))

    # The rate is words per unit weight. Each pass redistributes the budget left by capped sources.
    weight = col("weight")
    cap = max_epochs * col("source_size")
    rate = 0.0
    while True:
        is_capped = cap <= weight * rate
        remaining = budget_share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        # Sum the weights as decimals so the total is order-independent.
        uncapped_weight = F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))).cast(
            "double"
        )
        next_rate = sources.agg(try_divide(remaining, uncapped_weight)).first()[0]
        if next_rate is None or next_rate <= rate:
            break
        rate = next_rate
    return GroupLookup.of(
        sources.withColumn("target", least(cap, weight * rate)), "source"
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate schedules and add their cumulative integrals (``areas``) and total (``weight``)."""
    values = col("weights").cast("array<double>")
    is_valid = (size(values) > 0) & forall(
        values, lambda w: (w >= 0) & (w < float("inf"))
    )
    checks = schedules.groupBy("source").agg(
        (count_if(is_valid) * count("*")).alias("n")
    )
    if invalid := checks.filter("n != 1").first():
        raise ValueError(
            f"Source {invalid.source} needs one schedule of weights that are 0 or more."
        )

    weights = when(size(values) == 1, concat(values, values)).otherwise(values)
    steps = size(weights) - 1

    def add_area(areas: Column, step: Column) -> Column:
        trapezoid_area = (get(weights, step - 1) + get(weights, step)) / (2 * steps)
        return array_append(areas, element_at(areas, -1) + trapezoid_area)

    areas = aggregate(
        sequence(lit(1), steps), lit([0.0]).cast("array<double>"), add_area
    )
    return schedules.select(
        col("source").alias("scheduled"), weights.alias("weights"), areas.alias("areas")
    ).withColumn("weight", element_at("areas", -1))


def _invert_schedule_integral(area: Column) -> Column:
    """Solve a quadratic for the position at which the row's schedule integral reaches ``area``."""
    steps = size("weights") - 1
    step = size(
        F.filter(F.slice("areas", 2, steps - 1), lambda cumulative: cumulative <= area)
    )
    w_start = get("weights", step)
    w_end = get("weights", step + 1)
    residual = (area - get("areas", step)) * steps
    weight = sqrt(
        greatest(w_start * w_start + 2 * (w_end - w_start) * residual, lit(0.0))
    )
    return (
        step + coalesce(try_divide(2 * residual, w_start + weight), lit(0.0))
    ) / steps
