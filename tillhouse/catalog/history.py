"""Maintain product version history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.catalog.snapshots import TRACKED_COLUMNS, get_daily_values
from tillhouse.schemas import BIGINT, BOOLEAN, DATE, DOUBLE, INT, STRING, schema
from tillhouse.sinks.table import Table, WriteResult

VERSIONS_SCHEMA = schema(
    sku=BIGINT,
    version_no=INT,
    name=STRING,
    category=STRING,
    regular_price=DOUBLE,
    sale_price=DOUBLE,
    valid_from=DATE,
    valid_to=DATE,
    is_current=BOOLEAN,
)

# Closed versions never change, so a new pull only rewrites the open partition and adds a new one.
VERSIONS_PARTITIONING = ["valid_to"]


def build_product_versions(
    products: DataFrame, prior_versions: DataFrame | None = None
) -> DataFrame:
    """Collapse consecutive unchanged snapshots into one version; ``valid_to`` is exclusive.

    ``prior_versions`` holds the version of each SKU that was open before the first snapshot.
    That version is extended or closed, and version numbering continues from it.
    """
    states = get_daily_values(products, *TRACKED_COLUMNS).select(
        "sku",
        *TRACKED_COLUMNS,
        F.col("dt").alias("valid_from"),
        F.lit(1).alias("version_no"),
    )
    if prior_versions is not None:
        states = states.unionByName(prior_versions.select(*states.columns))
    sku_window = Window.partitionBy("sku").orderBy("valid_from")
    state = F.struct(*TRACKED_COLUMNS)
    flagged = states.withColumn("same", F.lag(state).over(sku_window).eqNullSafe(state))
    versions = flagged.filter("NOT same").withColumns(
        {
            "version_no": F.first("version_no").over(sku_window)
            + F.row_number().over(sku_window)
            - 1,
            "valid_to": F.lead("valid_from").over(sku_window),
        }
    )
    return versions.withColumn("is_current", F.isnull("valid_to")).select(
        *VERSIONS_SCHEMA.names
    )


def merge_snapshots(products: DataFrame, history: Table) -> WriteResult:
    """Merge the latest snapshots into the stored history.

    The history is first rolled back to the day before the snapshots, so the merge is idempotent
    and a restated pull replaces the earlier one. To restate an older date, pass all snapshots
    from that date onward.
    """
    start_date, end_date = products.agg(F.min("dt"), F.max("dt")).first()
    history.prepare()
    if start_date is None:
        return WriteResult(0, ())
    if not history.read([None]).filter(F.col("valid_from") > end_date).isEmpty():
        raise ValueError(
            f"the history goes beyond {end_date}; merge all snapshots since {start_date}"
        )
    affected_partitions = [
        day for day in history.partitions() if day is None or day >= start_date
    ]
    return history.rewrite(
        affected_partitions,
        lambda existing: build_product_versions(
            products, existing.filter(F.col("valid_from") < start_date)
        ),
    )
