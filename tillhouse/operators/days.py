"""Operators on the ``dt`` column. Their size is bounded by the number of dates, not of rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.constants import typed_literal
from tillhouse.session import get_shuffle_partitions


def min_date(df: DataFrame) -> Column:
    """Return the earliest ``dt`` as a scalar subquery."""
    return df.agg(F.min("dt")).scalar()


def max_date(df: DataFrame) -> Column:
    """Return the latest ``dt`` as a scalar subquery."""
    return df.agg(F.max("dt")).scalar()


def distinct_dates(df: DataFrame) -> Column:
    """Return the distinct dates in ascending order as a scalar subquery."""
    return df.select("dt").distinct().agg(F.sort_array(F.collect_list("dt"))).scalar()


def collect_dates(df: DataFrame, date_col: Column | str = "dt") -> list[date]:
    """Collect the distinct dates to the driver, to identify the partitions a job affects."""
    return sorted((dt for (dt,) in df.select(date_col).distinct().collect()), key=str)


def repartition_by_date(df: DataFrame, date_col: Column) -> DataFrame:
    """Repartition so that each partition contains only one value of ``date_col``."""
    dates = [str(dt) for dt in collect_dates(df, date_col)]
    if not dates:
        return df
    partitions_per_date = max(1, get_shuffle_partitions(df.sparkSession) // len(dates))
    date_index = F.array_position(typed_literal(dates, "array<date>"), date_col) - 1
    partition_id = date_index * partitions_per_date + F.pmod(
        F.xxhash64(*df.columns), partitions_per_date
    )
    return df.repartitionById(
        len(dates) * partitions_per_date, partition_id.cast("int")
    )


def with_adjacent_dates(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add ``previous_dt`` and ``next_dt``, the dates in ``calendar`` adjacent to each ``dt``."""
    dates = (
        calendar.select("dt")
        .distinct()
        .agg(F.sort_array(F.collect_list("dt")).alias("days"))
    )
    adjacent_dates = dates.select(
        "days", F.posexplode("days").alias("place", "dt")
    ).selectExpr(
        "dt", "get(days, place - 1) AS previous_dt", "get(days, place + 1) AS next_dt"
    )
    # Safe to broadcast: at most one row per calendar date.
    return df.join(F.broadcast(adjacent_dates), "dt")


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    end_date: Column,
    start_date: Column | None = None,
) -> DataFrame:
    """Return one row per key and calendar date, forward-filled from the key's most recent row.

    ``df`` must have one row per key and ``dt``. Dates run from ``start_date`` (by default the
    key's first date) to ``end_date``. ``source_dt`` is the date of the source row; it and the
    value columns are null on dates before a key's first row.
    """
    value_cols = [name for name in df.columns if name not in (*keys, "dt")]
    date_window = Window.partitionBy(*keys).orderBy("dt")
    span_start = F.col("dt")
    if start_date is not None:
        span_start = F.when(
            F.row_number().over(date_window) == 1, start_date
        ).otherwise(F.greatest(span_start, start_date))
    span_end = F.least(F.date_sub(F.lead("dt").over(date_window), 1), end_date)
    spans = df.select(
        *keys,
        *value_cols,
        F.col("dt").alias("source_dt"),
        span_start.alias("_start"),
        span_end.alias("_end")
    )
    exploded = spans.filter("_start <= _end").withColumn(
        "dt", F.explode(F.sequence("_start", "_end"))
    )
    has_source = F.col("source_dt") <= F.col("dt")
    filled_cols = [
        F.when(has_source, F.col(name)).alias(name)
        for name in (*value_cols, "source_dt")
    ]
    return exploded.select(*keys, "dt", *filled_cols)


def fill_missing_dates(
    df: DataFrame,
    keys: Sequence[str],
    end_date: Column,
    start_date: Column | None = None,
) -> DataFrame:
    """Add rows for missing dates like :func:`forward_fill`, but leave their values null."""
    value_cols = [name for name in df.columns if name not in (*keys, "dt")]
    is_observed = F.col("source_dt") == F.col("dt")
    return forward_fill(df, keys, end_date, start_date).select(
        *keys,
        "dt",
        *(F.when(is_observed, F.col(name)).alias(name) for name in value_cols)
    )
