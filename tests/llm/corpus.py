"""Small test corpora and shared helpers. All texts and vectors are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

SYLLABLES = "ka lo mi ren tus ab ór ne vi sch qu ße do pa".split()

# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = [
    *"rest digest length draw lane rank step size shard slot position part ids key spans".split(),
    *"changed score lang_pred n_lines n_dropped dropped fingerprint stays count keeper n".split(),
    *"cleared kept start offset piece node space block leaf pivot ticket copies a.b `q`".split(),
]


def generate_text(num_words: int, seed: int, syllables: list[str] = SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_ROWS: Rows = [
    (-1, None),
    (-2, ""),
    (-3, " \t\n\r\x0b\x0c "),
    (-4, "x"),
    (-5, "Ünïcode 漢字 🙂 \x00     İ ſ\u0085 end "),
    (None, generate_text(60, 901)),
    (None, None),
    (-6, generate_text(70, 902)),
    (-6, generate_text(70, 902)),
    (-6, generate_text(50, 903)),
    (2**63 - 1, generate_text(40_000, 904)),
    (-7, "a" * 5_000),
]


def documents(spark: SparkSession, rows: Rows, num_partitions: int = 3) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.table(
        [[row[0] for row in rows], [row[1] for row in rows]], schema=schema
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def counted(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def reference_component_ids(
    adjacency: np.ndarray, ids: list[int | None]
) -> list[int | None]:
    """Return the smallest id in each node's connected component. ``adjacency`` must be symmetric."""
    labels = np.arange(len(ids))
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(labels, min_labels)
    min_id_by_label = {}
    for label, node_id in zip(labels, ids):
        if node_id is not None:
            min_id_by_label[label] = min(node_id, min_id_by_label.get(label, node_id))
    return [min_id_by_label.get(label) for label in labels]
