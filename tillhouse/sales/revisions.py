"""Track revisions to daily store sales caused by late-arriving rows and corrections."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.calendar import utc_date
from tillhouse.functions.money import cents, from_cents, sum_or_zero
from tillhouse.operators.latest import get_latest_rows
from tillhouse.schemas import BIGINT, DATE, DOUBLE, INT, schema

REVISIONS_SCHEMA = schema(
    dt=DATE,
    store_id=INT,
    known_from=DATE,
    known_to=DATE,
    revision=INT,
    transactions=BIGINT,
    units_sold=BIGINT,
    revenue=DOUBLE,
    revenue_change=DOUBLE,
)


def build_revision_history(transactions: DataFrame) -> DataFrame:
    """Return one row per store-day and UTC ingestion date on which its totals changed.

    Each revision reflects the latest transaction versions as of that date. A version is added on
    its ingestion date and reversed when superseded, which avoids recomputing each date in full.
    """
    arrivals = transactions.withColumn("arrived", utc_date("ingested_at"))
    superseded_date = F.lead("arrived").over(
        Window.partitionBy("transaction_id").orderBy("arrived")
    )
    changelog = (
        get_latest_rows(arrivals, ["transaction_id", "arrived"])
        .withColumn("replaced", superseded_date)
        .selectExpr("*", "stack(2, arrived, 1L, replaced, -1L) AS (known_from, sign)")
        .filter("known_from IS NOT NULL")
    )
    deltas = changelog.groupBy("dt", "store_id", "known_from").agg(
        F.sum("sign").alias("rows"),
        F.sum(F.col("sign") * F.col("quantity")).alias("units"),
        sum_or_zero(F.col("sign") * cents("total_price")).alias("cents"),
    )
    revision_window = Window.partitionBy("dt", "store_id").orderBy("known_from")
    return deltas.filter("rows != 0 OR units != 0 OR cents != 0").select(
        "dt",
        "store_id",
        "known_from",
        F.lead("known_from").over(revision_window).alias("known_to"),
        F.row_number().over(revision_window).alias("revision"),
        F.sum("rows").over(revision_window).alias("transactions"),
        F.sum("units").over(revision_window).alias("units_sold"),
        from_cents(F.sum("cents").over(revision_window)).alias("revenue"),
        from_cents("cents").alias("revenue_change"),
    )


def get_revisions_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the revision of each store-day that was current at the end of ``as_of_date``."""
    not_superseded = F.isnull("known_to") | (F.col("known_to") > as_of_date)
    return history.filter((F.col("known_from") <= as_of_date) & not_superseded)
