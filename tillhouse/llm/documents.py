"""Shared helpers for text operators: document join keys and pass-through columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DOCUMENT_KEY = ("doc_id", "digest")


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    return F.col("text").cast("string").alias("text")


def document_key_columns() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, used to join results back to their documents.

    The text digest distinguishes rows with duplicate or null ids. The id distinguishes rows with
    identical text, so that they do not become a hot join key.
    """
    return [document_id(), F.xxhash64(document_text()).alias("digest")]


def pack_other_columns(docs: DataFrame, *exclude: str) -> Column:
    """Pack all columns not in ``exclude`` into a ``rest`` struct to avoid name collisions."""
    columns = [
        _quoted_column(name) for name in docs.columns if name.lower() not in exclude
    ]
    return F.struct(*columns).alias("rest")


def restore_document_columns(docs: DataFrame, rewritten: DataFrame) -> DataFrame:
    """Restore the columns of ``docs`` from ``text`` and the :func:`pack_other_columns` struct.

    If there is an ``n_chars`` column, it is recomputed for rows where ``changed`` is true.
    """

    def restore_column(name: str) -> Column:
        if name.lower() == "text":
            return F.col("text")
        if name.lower() == "n_chars":
            length = F.length("text").cast(docs.schema[name].dataType)
            return F.when(F.col("changed"), length).otherwise(F.col("rest")[name])
        return F.col("rest")[name]

    return rewritten.select(
        *(restore_column(name).alias(name) for name in docs.columns)
    )


def _quoted_column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")
