"""Upserts for tables that do not support MERGE."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.joins import join_null_safe
from tillhouse.operators.latest import get_max_rows


def upsert(
    target: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert ``updates`` into ``target``, replacing all rows with a matching key (null-safe).

    If a key can have multiple updates, pass ``order_by`` to keep the one with the greatest values
    in those columns. Columns that exist only in ``updates`` are dropped. The operation is
    idempotent.
    """
    latest_updates = get_max_rows(updates, keys, order_by) if order_by else updates
    unmatched = join_null_safe(target, latest_updates.select(*keys), keys, "left_anti")
    return unmatched.unionByName(latest_updates.select(*target.columns))
