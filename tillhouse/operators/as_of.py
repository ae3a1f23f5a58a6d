"""As-of lookups implemented as equi-joins."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lookup_as_of(versions: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Return the latest version on or before ``dt`` for each distinct key and date in ``facts``.

    ``versions`` must have one row per key and ``dt``. The result has the key, the lookup date, the
    version's date as ``valid_from`` and its other columns; dates before a key's first version
    are dropped.

    Lookup dates are deduplicated first, so the window sees at most two rows per key and date
    regardless of fact volume. Facts then join the result on key and date, with no range condition.
    """
    value_cols = [name for name in versions.columns if name not in (key, "dt")]
    version = F.struct(F.col("dt").alias("valid_from"), *value_cols)
    timeline = versions.select(key, "dt", version.alias("version")).unionByName(
        facts.select(key, "dt").distinct(), allowMissingColumns=True
    )
    is_lookup = F.col("version").isNull()
    as_of_window = (
        Window.partitionBy(key)
        .orderBy("dt", is_lookup)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "answer", F.last("version", ignorenulls=True).over(as_of_window)
        )
        .filter(is_lookup & F.col("answer").isNotNull())
        .select(key, "dt", "answer.*")
    )
