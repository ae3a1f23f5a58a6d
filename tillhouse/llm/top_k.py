"""Exact search for the highest inner products, through a pivot-distance index.

Vectors are sorted by their nearest pivot and their distance to it (Jagadish et al., "iDistance",
2005). Consecutive ones form annuli around the pivots, and consecutive annuli form leaves of an
equal number of rows, however crowded a pivot is. The triangle inequality bounds the score of
anything in an annulus, so a query expands annuli from the most promising on and stops at the first
whose bound cannot beat its k-th result.

A query first searches its one most promising leaf. Its k-th result there decides which other leaves
it is sent to at all. Only the pivots are broadcast; queries meet leaves in blocks.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import run_start_mask, group_indices, concat_ranges
from tillhouse.llm.batches import Batches, split_batches
from tillhouse.llm.blocks import assign_blocks
from tillhouse.llm.sampling import is_sample_candidate
from tillhouse.llm.vectors import fit_centroids, is_finite, to_matrix, assign_clusters
from tillhouse.operators.ranking import number_rows, get_top_k_per_group
from tillhouse.scratch import materialize

_MIN_SCORE = np.iinfo(np.int64).min
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class IndexSettings:
    """The shape of the index, which changes the work and never the result.

    ``pivots`` are fitted on ``sample_size`` vectors. An annulus has up to ``annulus_rows`` vectors,
    a leaf ``leaf_rows``, and a page of the directory describes ``page_leaves`` leaves. A task holds
    one leaf or page, and about ``block_queries`` queries.
    """

    pivots: int = 64
    sample_size: int = 4096
    annulus_rows: int = 256
    leaf_rows: int = 8192
    page_leaves: int = 32
    block_queries: int = 1024


@dataclass(frozen=True)
class PivotIndex:
    """Stored ``vectors`` with their ``leaf`` and annulus, and the ``directory`` of the annuli."""

    pivots: Broadcast
    vectors: DataFrame
    directory: DataFrame
    pages: int
    settings: IndexSettings


def quantize_vector(vector: Column, scale: float) -> Column:
    """``floor(scale * x)`` of every component, or null unless all are finite."""
    scaled = F.transform(vector.cast("array<double>"), lambda x: x * scale)
    return F.when(is_finite(scaled), F.transform(scaled, lambda x: F.floor(x)))


def index_vectors(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> PivotIndex:
    """Index all rows of ``vec_id`` and an integer ``vector``; other columns are ignored.

    A row takes no part if its id or vector is null, if the vector holds a null, or if its squared
    length reaches 2**62, beyond which scores could overflow. Shorter vectors end in zeros.
    """
    rows = _filter_valid_vectors(vectors, "vec_id")
    count, width = rows.agg(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    draw = F.xxhash64("vec_id", "vector")
    few = rows.filter(is_sample_candidate(draw, count, settings.sample_size))
    sample = few.orderBy(draw).limit(settings.sample_size).toArrow()["vector"]
    points = (
        to_matrix(sample, width).astype(float) if len(sample) else np.zeros((1, width))
    )
    pivots = rows.sparkSession.sparkContext.broadcast(
        fit_centroids(points, settings.pivots)
    )

    def key(batches: Batches) -> Batches:
        for batch in split_batches(batches, "vector", 1 << 18):
            points = to_matrix(batch["vector"], width).astype(float)
            pivot = assign_clusters(points, pivots.value)
            radius = np.linalg.norm(points - pivots.value[pivot], axis=1)
            added = {
                "pivot": pivot,
                "radius": radius,
                "norm": np.linalg.norm(points, axis=1),
            }
            yield pa.record_batch(
                {"vec_id": batch["vec_id"], "vector": batch["vector"]} | added
            )

    schema = "vec_id long, vector array<long>, pivot long, radius double, norm double"
    numbered = number_rows(rows.mapInArrow(key, schema), ["pivot", "radius", "vec_id"])
    leaves = -(-numbered.count // settings.leaf_rows)
    even_rows = -(-numbered.count // leaves) if leaves else 1
    stored = materialize(
        numbered.rows.withColumns(
            {
                "leaf": F.expr(f"(row_no - 1) div {even_rows}"),
                "annulus": F.expr(f"(row_no - 1) div {settings.annulus_rows} + pivot"),
            }
        )
    )
    directory = materialize(
        stored.groupBy("leaf", "annulus", "pivot").agg(
            F.min("radius").alias("inner"),
            F.max("radius").alias("outer"),
            F.max("norm").alias("norm"),
            F.min("vec_id").alias("first_id"),
            F.expr(f"leaf div {settings.page_leaves}").alias("page"),
        )
    )
    return PivotIndex(
        pivots, stored, directory, -(-leaves // settings.page_leaves), settings
    )


def search_top_k(
    index: PivotIndex, queries: DataFrame, k: int, skip_own: bool = True
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    ``queries`` has ``query_id`` and ``vector``, under the same conditions as indexed rows. The
    score is the exact inner product, and ties go to the smaller id. With ``skip_own``, rows with
    the query's id are no candidates. A query has fewer results only if there are fewer candidates.
    Repeated rows are separate queries and separate candidates.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ticket = F.monotonically_increasing_id()
    asked = materialize(
        _filter_valid_vectors(queries, "query_id").withColumn("ticket", ticket)
    )
    blocks = max(1, -(-asked.count() // index.settings.block_queries))

    def best(found: DataFrame) -> DataFrame:
        return get_top_k_per_group(
            found, ["ticket"], [F.desc("score"), "vec_id"], k, "rank"
        )

    unbarred = asked.withColumns(
        {"bar": F.lit(_MIN_SCORE), "bar_id": F.lit(_MIN_SCORE)}
    )
    homes = materialize(
        _route_queries(index, unbarred, blocks, _select_nearest_leaf)
        .groupBy("ticket")
        .agg(F.min(F.struct("distance", "leaf")).leaf.alias("leaf"))
    )
    at_home = materialize(best(_visit(index, unbarred, homes, k, skip_own)))

    bars = at_home.filter(f"rank = {k}").selectExpr(
        "ticket", "score AS bar", "vec_id AS bar_id"
    )
    barred = asked.join(bars, "ticket", "left").withColumns(
        {name: F.coalesce(name, F.lit(_MIN_SCORE)) for name in ("bar", "bar_id")}
    )
    promising = _route_queries(index, barred, blocks, _select_candidate_leaves).select(
        "ticket", "leaf"
    )
    further = materialize(promising.join(homes, ["ticket", "leaf"], "left_anti"))
    found = at_home.drop("rank").unionByName(
        _visit(index, barred, further, k, skip_own)
    )
    return best(found).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(rows: DataFrame, id_column: str) -> DataFrame:
    typed = rows.select(
        F.col(id_column).cast("long"), F.col("vector").cast("array<long>")
    )
    square = F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x
    )
    return typed.filter(F.col(id_column).isNotNull() & (square < 2.0**62))


class _ScoreBounds:
    """For a block of queries and some annuli, the highest ``score`` that each pair can have."""

    def __init__(
        self, queries: pa.Table, annuli: dict[str, np.ndarray], pivots: np.ndarray
    ):
        points = to_matrix(queries["vector"], pivots.shape[1]).astype(float)
        centres = pivots[annuli["pivot"]]
        squares = (points**2).sum(axis=1)[:, None]
        along = points @ centres.T
        magnitude = squares + (centres**2).sum(axis=1)
        to_pivot = np.sqrt(np.maximum(magnitude - 2 * along, 0))
        gap = np.maximum(
            np.maximum(to_pivot - annuli["outer"], annuli["inner"] - to_pivot), 0
        )
        # q.x is both (|q|^2 + |x|^2 - |q - x|^2) / 2 and q.p + q.(x - p).
        by_distance = (squares + annuli["norm"] ** 2 - gap**2) / 2
        by_direction = along + np.sqrt(squares) * annuli["outer"]
        slack = _ROUNDING_TOLERANCE * (magnitude + annuli["norm"] ** 2)
        self.score = np.floor(np.minimum(by_distance, by_direction) + slack).astype(
            np.int64
        )
        self.distance = to_pivot + gap
        self._first_id = annuli["first_id"]

    def can_beat(self, bar: np.ndarray, bar_id: np.ndarray) -> np.ndarray:
        """Marks the annuli that may hold a result as good as each query's score and id to beat."""
        bar, bar_id = bar[:, None], bar_id[:, None]
        return (self.score > bar) | (self.score == bar) & (self._first_id <= bar_id)


_LeafSelector = Callable[
    [pa.Table, _ScoreBounds, np.ndarray], tuple[np.ndarray, np.ndarray]
]


def _select_nearest_leaf(queries: pa.Table, bounds: _ScoreBounds, leaves: np.ndarray):
    return np.arange(len(queries)), bounds.distance.argmin(axis=1)


def _select_candidate_leaves(
    queries: pa.Table, bounds: _ScoreBounds, leaves: np.ndarray
):
    firsts = np.flatnonzero(run_start_mask(leaves))
    hopeful = bounds.can_beat(queries["bar"].to_numpy(), queries["bar_id"].to_numpy())
    query, leaf = np.nonzero(np.logical_or.reduceat(hopeful, firsts, axis=1))
    return query, firsts[leaf]


def _route_queries(
    index: PivotIndex, queries: DataFrame, blocks: int, choose: _LeafSelector
) -> DataFrame:
    """``ticket``, ``leaf`` and ``distance`` of the annuli that ``choose`` picks on each page."""
    pivots = index.pivots

    def route(block: pa.Table, page: pa.Table) -> pa.Table:
        if not len(block) or not len(page):
            return pa.table({})
        page = page.sort_by("leaf")
        annuli = {name: page[name].to_numpy() for name in page.column_names}
        bounds = _ScoreBounds(block, annuli, pivots.value)
        query, annulus = choose(block, bounds, annuli["leaf"])
        leaf = annuli["leaf"][annulus]
        distance = bounds.distance[query, annulus]
        return pa.table(
            {"ticket": block["ticket"].take(query), "leaf": leaf, "distance": distance}
        )

    def numbers(count: int) -> Column:
        return F.expr(f"explode(sequence(0L, {max(count, 1) - 1}))")

    paged = queries.withColumn("block", F.pmod(F.xxhash64("ticket"), F.lit(blocks)))
    return (
        paged.withColumn("page", numbers(index.pages))
        .groupBy("page", "block")
        .cogroup(
            index.directory.withColumn("block", numbers(blocks)).groupBy(
                "page", "block"
            )
        )
        .applyInArrow(route, "ticket long, leaf long, distance double")
    )


def _visit(
    index: PivotIndex, queries: DataFrame, visits: DataFrame, k: int, skip_own: bool
) -> DataFrame:
    """For each ``ticket`` and ``leaf`` in ``visits``, the best ``k`` that reach the query's bar."""
    pivots = index.pivots

    def scan(block: pa.Table, leaf: pa.Table) -> pa.Table:
        leaf = leaf.sort_by("row_no")
        query, vec_id, score = _search_leaf(block, leaf, pivots.value, k, skip_own)
        found = block.select(["ticket", "query_id"]).take(query)
        return found.append_column("vec_id", [vec_id]).append_column("score", [score])

    blocked = assign_blocks(
        visits, "leaf", index.settings.block_queries, F.xxhash64("ticket")
    )
    leaves = index.vectors.join(blocked.select("leaf", "block").distinct(), "leaf")
    return (
        blocked.join(queries, "ticket")
        .groupBy("leaf", "block")
        .cogroup(leaves.withColumnRenamed("block", "copy").groupBy("leaf", "copy"))
        .applyInArrow(scan, "ticket long, query_id long, vec_id long, score long")
    )


def _search_leaf(
    queries: pa.Table, leaf: pa.Table, pivots: np.ndarray, k: int, skip_own: bool
) -> np.ndarray:
    """Rows of query numbers, ids and scores: what each query finds in one sorted leaf."""
    ids = leaf["vec_id"].to_numpy()
    radius = leaf["radius"].to_numpy()
    firsts = np.flatnonzero(run_start_mask(leaf["annulus"].to_numpy()))
    ends = np.append(firsts[1:], len(leaf))
    annuli = {
        "pivot": leaf["pivot"].to_numpy()[firsts],
        "inner": radius[firsts],
        "outer": radius[ends - 1],
        "norm": np.maximum.reduceat(leaf["norm"].to_numpy(), firsts),
        "first_id": np.minimum.reduceat(ids, firsts),
    }
    bounds = _ScoreBounds(queries, annuli, pivots)
    asking, stored = (
        to_matrix(rows["vector"], pivots.shape[1]) for rows in (queries, leaf)
    )
    # Doubles multiply much faster, and exactly while no partial sum can pass 2**53.
    if np.linalg.norm(asking, axis=1).max() * annuli["norm"].max() < 2.0**52:
        asking = asking.astype(float)
        stored = stored.astype(float)

    own, bar, bar_id = (
        queries[name].to_numpy().copy() for name in ("query_id", "bar", "bar_id")
    )
    best = np.empty((3, 0), np.int64)
    unopened = np.ones(bounds.score.shape, bool)
    while (hopeful := unopened & bounds.can_beat(bar, bar_id)).any():
        active = np.flatnonzero(hopeful.any(axis=1))
        chosen = np.where(hopeful, bounds.score, _MIN_SCORE)[active].argmax(axis=1)
        unopened[active, chosen] = False
        found = [best]
        for annulus, places in group_indices(chosen):
            query, rows = active[places], slice(firsts[annulus], ends[annulus])
            scores = (asking[query] @ stored[rows].T).astype(np.int64)
            good = scores >= bar[query, None]
            if skip_own:
                good &= ids[rows] != own[query, None]
            hit, row = np.nonzero(good)
            found.append(np.stack([query[hit], ids[rows][row], scores[good]]))
        best = np.hstack(found)
        best = best[:, np.lexsort((best[1], -best[2], best[0]))]
        rank = concat_ranges(1, np.bincount(best[0], minlength=1))
        query, bar_id[query], bar[query] = best[:, rank == k]
        best = best[:, rank <= k]
    return best
