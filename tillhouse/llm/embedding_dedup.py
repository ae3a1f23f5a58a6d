"""Near-duplicate embedding detection using a proximity graph with robust pruning.

1. Collapse identical vectors with the same label into one node with a count.
2. Cluster each label hierarchically into shards, assigning each node to several nearby shards.
3. Build a graph per shard, then merge each node's adjacency lists across its shards.
4. Run a range search for each node in each of its shards, starting from the medoids and expanding
   while it finds near duplicates. Verify every link in double precision.
5. Measure recall on a sample against brute-force ground truth. If too low, retry with a wider search.

Tasks emit only link counts and one edge per node, so a dense cluster of near duplicates is never
output as individual pairs. A shard that clustering cannot split is searched one block pair at a time.
"""

from dataclasses import dataclass, replace
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import proximity_graph as graphs
from tillhouse.llm.arrays import group_indices, union_components, owners
from tillhouse.llm.batches import Batches, value_lengths, list_array, split_batches
from tillhouse.llm.blocks import explode_block_pairs, assign_blocks
from tillhouse.llm.sampling import is_sample_candidate
from tillhouse.llm.vectors import is_finite, to_matrix, normalize_rows
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import salted_join
from tillhouse.operators.ranking import get_top_k_per_group
from tillhouse.scratch import materialize
from tillhouse.session import get_shuffle_partitions

MIN_COSINE = 0.93

_FLOAT32_TOLERANCE = 1e-4
_ATTEMPTS = 4


@dataclass(frozen=True)
class GraphSettings:
    """Parameters for building and searching the graph index.

    Each node is assigned to ``overlap`` shards of up to about ``shard_size`` nodes. Each clustering
    level fits up to ``fanout`` centroids on ``sample_size`` nodes per shard. A node keeps ``degree``
    neighbours per shard, pruned with ``alpha``, and ``beam`` is the search beam width. Recall is
    measured on ``audit_size`` nodes and must reach ``min_recall``.
    """

    shard_size: int = 2048
    overlap: int = 2
    fanout: int = 128
    sample_size: int = 8192
    degree: int = 24
    alpha: float = 1.2
    beam: int = 24
    audit_size: int = 1024
    min_recall: float = 0.95


@dataclass(frozen=True)
class VectorDedupResult:
    """The output ``rows``, the measured ``recall`` and the number of ground-truth links audited."""

    rows: DataFrame
    recall: float
    audited_links: int


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    settings: GraphSettings = GraphSettings(),
) -> VectorDedupResult:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``embeddings``.

    Two rows are linked if they have the same ``label`` and ``embedding`` dimension, and the search
    finds them with a cosine similarity of at least ``min_cosine``. Rows with a null label or a null,
    empty, zero or non-finite vector are never linked. ``component_id`` is the smallest id in the
    connected component, and ``kept`` is true when it equals the row's id. Duplicate rows are linked
    to each other, and ``component_id`` is null only if every id in the component is null. Other
    columns are ignored. Raises ``RuntimeError`` if recall is still too low after the last attempt.
    """
    vector = F.col("embedding").cast("array<double>")
    is_valid = (
        F.col("label").isNotNull()
        & is_finite(vector)
        & F.exists(vector, lambda x: x != 0)
    )
    space = F.to_json(F.struct("label", F.size(vector).alias("width")))
    rows = embeddings.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, space).alias("space"),
        vector.alias("vector"),
    )
    nodes = materialize(
        rows.filter("space IS NOT NULL")
        .groupBy("space", "vector")
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumns(
            {"node": F.monotonically_increasing_id(), "draw": F.xxhash64("vector")}
        )
    )

    ground_truth = _sample_ground_truth(nodes, min_cosine, settings.audit_size)
    for _ in range(_ATTEMPTS):
        members = _assign_overlapping_shards(nodes, min_cosine, settings)
        graph = _build_merged_graph(members, min_cosine, settings)
        matches = materialize(_search_graph(graph, min_cosine, settings))
        recall, audited_links = _compute_recall(matches, ground_truth)
        if recall >= settings.min_recall:
            return VectorDedupResult(
                _build_result(rows, nodes, matches), recall, audited_links
            )
        overrides = {
            name: 2 * getattr(settings, name) for name in ("overlap", "degree", "beam")
        }
        settings = replace(settings, **overrides)
    raise RuntimeError(f"the search found only {recall:.1%} of the audited links")


def _unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return normalize_rows(to_matrix(rows["vector"]))


def _group_without_coalescing(rows: DataFrame, *keys: str):
    """Group with a fixed partition count so AQE cannot coalesce small, compute-heavy partitions."""
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys).groupBy(
        *keys
    )


def _assign_overlapping_shards(
    nodes: DataFrame, min_cosine: float, settings: GraphSettings
) -> DataFrame:
    """Return one row per node and assigned ``shard``, with the node's ``block`` in that shard."""
    node_columns = ["node", "vector", "copies", "draw"]

    def split_into_blocks(members: DataFrame) -> DataFrame:
        members = members.select(*node_columns, "shard")
        return materialize(
            assign_blocks(members, "shard", settings.shard_size, F.xxhash64("draw"))
        )

    def get_shard_count(num_members: int) -> int:
        """Return a shard count targeting two thirds of ``shard_size``, since clusters are uneven."""
        if num_members <= settings.shard_size:
            return 1
        return ceil(1.5 * settings.overlap * num_members / settings.shard_size)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        num_centroids = min(
            settings.fanout, get_shard_count(sample["members"][0].as_py())
        )
        centroids = graphs.fit_separated_centroids(
            _unit_vectors(sample.sort_by("n")), num_centroids, min_cosine
        )
        model = sample.select(["shard", "blocks"])[:1]
        return model.append_column("centres", [[centroids.tobytes()]])

    def assign_to_centroids(members: pa.Table, model: pa.Table) -> pa.Table:
        if not len(members):
            return pa.table({})
        vectors = _unit_vectors(members)
        centroids = np.frombuffer(model["centres"][0].as_py()).reshape(
            -1, vectors.shape[1]
        )
        similarities = vectors @ centroids.T
        nearest = np.argsort(-similarities, axis=1, kind="stable")[
            :, : settings.overlap
        ]
        row_idx = np.repeat(np.arange(len(members)), nearest.shape[1])
        centroid_idx = nearest.ravel()
        shard_ids = pa.array(
            [f"{model['shard'][0]}/{i}" for i in range(len(centroids))]
        )
        assigned = (
            members.select(node_columns)
            .take(row_idx)
            .append_column("shard", shard_ids.take(centroid_idx))
        )
        return assigned.append_column(
            "affinity", pa.array(similarities[row_idx, centroid_idx])
        )

    members = split_into_blocks(nodes.withColumnRenamed("space", "shard"))
    largest_shard_size = members.agg(F.max("members")).first()[0] or 0
    schema = members.selectExpr(
        *node_columns, "shard", "double(null) AS affinity"
    ).schema
    for _ in range(ceil(log(get_shard_count(largest_shard_size), settings.fanout))):
        sample_candidates = members.filter(
            is_sample_candidate(F.col("draw"), F.col("members"), settings.sample_size)
        )
        centroids = materialize(
            get_top_k_per_group(
                sample_candidates, ["shard"], ["draw"], settings.sample_size, "n"
            )
            .groupBy("shard")
            .applyInArrow(fit_centroids, "shard string, blocks long, centres binary")
            .withColumn("block", F.expr("explode(sequence(0, blocks - 1))"))
        )
        cogrouped = members.groupBy("shard", "block").cogroup(
            centroids.groupBy("shard", "block")
        )
        assignments = cogrouped.applyInArrow(assign_to_centroids, schema)
        order_by = [F.desc("affinity"), "shard"]
        members = split_into_blocks(
            get_top_k_per_group(assignments, ["node"], order_by, settings.overlap, "n")
        )
    return members


def _build_merged_graph(
    members: DataFrame, min_cosine: float, settings: GraphSettings
) -> DataFrame:
    """Build per-block graphs and add each node's ``shards``, merged ``neighbours`` and ``medoid`` flag."""

    def build_block_graph(block: pa.Table) -> pa.Table:
        block = block.sort_by("draw")
        vectors = _unit_vectors(block).astype(np.float32)
        node_indices = np.arange(len(block))
        medoids = graphs.find_medoids(vectors, min_cosine)
        graph = graphs.build_graph(
            vectors, medoids, settings.degree, settings.beam, settings.alpha
        )
        is_edge = graph != node_indices[:, None]
        neighbours = list_array(
            block["node"].to_numpy()[graph[is_edge]], is_edge.sum(axis=1)
        )
        adjacency = block.select(["node", "shard"]).append_column(
            "neighbours", neighbours
        )
        return adjacency.append_column(
            "medoid", pa.array(np.isin(node_indices, medoids))
        )

    merged_adjacency = (
        _group_without_coalescing(members, "shard", "block")
        .applyInArrow(
            build_block_graph,
            "node long, shard string, neighbours array<long>, medoid boolean",
        )
        .groupBy("node")
        .agg(
            F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias(
                "neighbours"
            ),
            F.collect_list("shard").alias("shards"),
            F.collect_list(F.when(F.col("medoid"), F.col("shard"))).alias("medoid_of"),
        )
    )
    is_medoid = F.array_contains("medoid_of", F.col("shard"))
    return (
        members.join(merged_adjacency, "node")
        .withColumn("medoid", is_medoid)
        .drop("medoid_of")
    )


def _search_graph(
    graph: DataFrame, min_cosine: float, settings: GraphSettings
) -> DataFrame:
    """Search each block pair and return each linked ``node`` with its local component ``root`` and
    the counts of ``partners`` (nodes) and ``links`` (rows) owned by that block pair."""

    def search_block_pair(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by("node")
        node_ids, block_ids, is_medoid = (
            block_pair[name].to_numpy() for name in ("node", "block", "medoid")
        )
        sources, targets = _flatten_lists(block_pair["neighbours"])
        is_local = np.isin(targets, node_ids)
        sources = sources[is_local]
        targets = np.searchsorted(node_ids, targets[is_local])
        adjacency = graphs.build_adjacency(len(block_pair), sources, targets)
        entry_points = [
            np.flatnonzero(is_medoid & (block_ids == block_id))
            for block_id in np.unique(block_ids)
        ]

        vectors = _unit_vectors(block_pair)
        threshold = min_cosine - _FLOAT32_TOLERANCE
        candidates = graphs.range_search(
            vectors.astype(np.float32),
            adjacency,
            entry_points,
            settings.beam,
            threshold,
        )
        candidates &= _owned_pairs_mask(block_pair)

        roots, (partners, links) = np.arange(len(block_pair)), np.zeros(
            (2, len(block_pair)), np.int64
        )
        for batch in graphs.batch_nodes(len(block_pair)):
            row_idx, match_idx = np.nonzero(candidates[batch])
            verified = (
                graphs.pair_cosines(vectors, batch[row_idx], match_idx) >= min_cosine
            )
            query_idx = batch[row_idx[verified]]
            match_idx = match_idx[verified]
            union_components(roots, query_idx, match_idx)
            np.add.at(partners, query_idx, 1)
            np.add.at(links, query_idx, block_pair["copies"].to_numpy()[match_idx])
        result = pa.table(
            {
                "node": node_ids,
                "root": node_ids[roots],
                "partners": partners,
                "links": links,
            }
        )
        return result.filter(partners > 0)

    block_pairs = _group_without_coalescing(
        explode_block_pairs(graph), "shard", "lower", "upper"
    )
    return block_pairs.applyInArrow(
        search_block_pair, "node long, root long, partners long, links long"
    )


def _flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every list element."""
    return owners(value_lengths(lists)), pc.list_flatten(lists).to_numpy()


def _owned_pairs_mask(block_pair: pa.Table) -> np.ndarray:
    """Return a mask of the node pairs that belong to this block pair and share no earlier shard."""
    block_ids = block_pair["block"].to_numpy()
    is_owned = (block_ids[:, None] != block_ids) | (
        block_pair["lower"][0] == block_pair["upper"][0]
    )
    row_idx, shards = _flatten_lists(block_pair["shards"])
    is_earlier = shards < block_pair["shard"][0].as_py()
    for _, indices in group_indices(
        np.unique(shards[is_earlier], return_inverse=True)[1]
    ):
        shard_rows = row_idx[is_earlier][indices]
        is_owned[np.ix_(shard_rows, shard_rows)] = False
    return is_owned


def _sample_ground_truth(
    nodes: DataFrame, min_cosine: float, sample_size: int
) -> DataFrame:
    """Count each sampled node's near duplicates (``in_range``) by brute force, omitting zero counts."""
    sample_hash = F.xxhash64("draw", F.lit("audit"))
    sample_candidates = nodes.filter(
        is_sample_candidate(sample_hash, nodes.count(), sample_size)
    )
    sample = sample_candidates.orderBy(sample_hash).limit(sample_size)
    sample_broadcast = nodes.sparkSession.sparkContext.broadcast(sample.toArrow())

    def count_neighbours(batches: Batches) -> Batches:
        spaces = sample_broadcast.value["space"].combine_chunks().dictionary_encode()
        queries_by_space = [
            sample_broadcast.value.take(idx)
            for _, idx in group_indices(spaces.indices.to_numpy())
        ]
        for batch in split_batches(batches, "vector", 1 << 17):
            space_ids = (
                pc.index_in(batch["space"], spaces.dictionary).fill_null(-1).to_numpy()
            )
            for space_id, idx in group_indices(space_ids):
                if space_id >= 0:
                    queries = queries_by_space[space_id]
                    candidates = batch.take(idx)
                    query_ids = queries["node"].to_numpy()
                    in_range = (
                        _unit_vectors(queries) @ _unit_vectors(candidates).T
                        >= min_cosine
                    )
                    in_range &= query_ids[:, None] != candidates["node"].to_numpy()
                    yield pa.record_batch(
                        {"node": query_ids, "in_range": in_range.sum(axis=1)}
                    )

    all_nodes = nodes.select("node", "space", "vector")
    partial_counts = all_nodes.mapInArrow(count_neighbours, "node long, in_range long")
    counts_by_node = partial_counts.filter("in_range > 0").groupBy("node")
    return materialize(counts_by_node.agg(F.sum("in_range").alias("in_range")))


def _compute_recall(matches: DataFrame, ground_truth: DataFrame) -> tuple[float, int]:
    """The lesser of the recall over all audited links and the mean recall of the audited nodes."""
    audited = matches.join(F.broadcast(ground_truth), "node")
    hits, recall_sum = audited.agg(
        F.sum("partners"), F.expr("sum(partners / in_range)")
    ).first()
    num_links, num_nodes = ground_truth.agg(F.sum("in_range"), F.count("*")).first()
    return (
        (min((hits or 0) / num_links, (recall_sum or 0) / num_nodes), num_links)
        if num_nodes
        else (1.0, 0)
    )


def _build_result(rows: DataFrame, nodes: DataFrame, matches: DataFrame) -> DataFrame:
    """Build the per-row result. Vector and component keys may be skewed, so both joins are salted."""
    components = connected_components(
        matches.selectExpr("node AS source", "root AS target")
    )
    members = (
        nodes.join(components, "node", "left")
        .join(
            matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_sizes = components.groupBy("component").count()
    node_results = salted_join(
        members,
        component_ids,
        ["component"],
        spread_by=F.col("draw"),
        sizes=component_sizes,
    )
    join_keys = ["space", "vector"]
    key_counts = nodes.withColumnRenamed("copies", "count")
    return (
        salted_join(
            rows,
            node_results,
            join_keys,
            "left",
            spread_by=F.xxhash64("vec_id"),
            sizes=key_counts,
        )
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )
