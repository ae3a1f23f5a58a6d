"""Near-duplicate detection using SimHash and pivot-based similarity search.

A fingerprint's coordinates are its Hamming distances to fixed reference fingerprints (pivots).
By the triangle inequality, the difference in any coordinate is a lower bound on the distance
between two fingerprints. A pair is pruned as soon as one coordinate differs by more than the
maximum distance, and the exact Hamming distance is computed only for the remaining candidates.

Coordinates also provide the bucket keys that co-locate fingerprints in a task. Bucketing uses an
all-zero pivot and, for each pair of adjacent bits, a pivot with only those bits set. Relative to
the all-zero pivot, flipping a bit changes exactly one other coordinate. With the coordinates split
into ``distance + 2`` bands, every pair within the distance therefore matches on at least two
bands. Each combination of two bands defines a bucket (``cell``), so there are no false negatives.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillhouse.llm.arrays import (
    run_start_mask,
    union_components,
    splitmix64,
    concat_ranges,
)
from tillhouse.llm.batches import (
    Batches,
    as_binary,
    map_text_batches,
    split_batches,
    rebatch_by_key,
)
from tillhouse.llm.blocks import explode_block_pairs, assign_blocks
from tillhouse.llm.documents import (
    DOCUMENT_KEY,
    document_key_columns,
    pack_other_columns,
    document_text,
)
from tillhouse.operators.graph import connected_components
from tillhouse.operators.joins import broadcast_if_small, join_null_safe, salted_join
from tillhouse.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

_PIVOTS = splitmix64(np.arange(1, 33, dtype=np.uint64))
_SHINGLE_BATCH_SIZE = (1 << 16) - 1
_PAIR_BATCH_SIZE = 1 << 15


def fingerprint_documents(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id``, a text ``digest`` and a 64-bit SimHash ``fingerprint`` for each row.

    Text is lowercased (A-Z only) and split on ASCII whitespace. A shingle is ``shingle_words``
    consecutive words joined by spaces, or all words if the text is shorter. A fingerprint bit is
    set if it is set in the XXH64 hash of more than half the shingles, counting duplicates. Null
    text and text without words get a fingerprint of zero.
    """

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            texts = as_binary(batch["text"]).to_pylist()
            bits = np.array([_majority_bits(text, shingle_words) for text in texts])
            packed = np.packbits(bits, axis=1).view(np.int64).ravel()
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(packed)
            )

    texts_df = docs.select(*document_key_columns(), document_text())
    return map_text_batches(
        texts_df, compute_fingerprints, "doc_id long, digest long, fingerprint long"
    )


def find_simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` per row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, so all
    texts without words share a component. ``component_id`` is the minimum id in the connected
    component. Duplicate rows get the same result. Rows with null ids are clustered normally, and
    ``component_id`` is null only if every id in the component is null. Other columns are ignored,
    and empty input yields empty output.
    """
    grouped_df = _assign_representatives(docs, shingle_words, max_distance)
    return grouped_df.select(
        "doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unchanged row per :func:`find_simhash_groups` component, choosing the minimum id."""
    is_representative = F.col("keeper.doc_id").eqNullSafe(F.col("doc_id")) & F.expr(
        "keeper.digest = digest"
    )
    duplicates_df = materialize(
        _assign_representatives(docs, shingle_words, max_distance)
        .groupBy(*DOCUMENT_KEY, is_representative.alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    num_keys, num_repeated_representatives = duplicates_df.agg(
        F.count("*"), F.count_if("stays")
    ).first()
    keyed_df = docs.select(pack_other_columns(docs), *document_key_columns())
    flagged_df = join_null_safe(
        keyed_df, broadcast_if_small(duplicates_df, num_keys), DOCUMENT_KEY, "left"
    )
    deduped_df = flagged_df.filter("stays IS NULL")
    if num_repeated_representatives:
        deduped_df = deduped_df.unionByName(
            flagged_df.filter("stays").dropDuplicates(list(DOCUMENT_KEY))
        )
    return deduped_df.select("rest.*")


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = 1 << 14,
) -> DataFrame:
    """Return a sparse edge list (``source``, ``target``) over distinct ``fingerprint`` values.

    The edges give the same connected components as all pairs within ``max_distance`` bits. Each
    task reduces the edges it finds to at most one per row. Buckets with more than ``block_size``
    fingerprints are searched one pair of blocks at a time.
    """
    if not 0 <= max_distance <= 30:
        raise ValueError("the distance must be between 0 and 30 bits")

    def find_edges(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "cell"):
            values = batch["fingerprint"].to_numpy()
            distinct, node_ids = np.unique(values, return_inverse=True)
            roots = np.arange(len(distinct))
            bits = values.view(np.uint64)
            pivot_distances = np.bitwise_count(_PIVOTS[:, None] ^ bits)
            for a, b in _find_candidate_pairs(
                batch["cell"].to_numpy(), pivot_distances, max_distance
            ):
                is_match = np.bitwise_count(bits[a] ^ bits[b]) <= max_distance
                union_components(roots, node_ids[a[is_match]], node_ids[b[is_match]])
            non_roots = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.record_batch(
                {"source": distinct[non_roots], "target": distinct[roots[non_roots]]}
            )

    bucketed_df = fingerprints_df.select(
        "fingerprint", F.explode(_bucket_keys(max_distance)).alias("cell")
    )
    blocks_df = assign_blocks(
        bucketed_df, "cell", block_size, F.xxhash64("fingerprint"), at_least=2
    )
    return (
        explode_block_pairs(blocks_df)
        .filter("lower < upper OR blocks = 1")
        .select(F.xxhash64("cell", "lower", "upper").alias("cell"), "fingerprint")
        .repartition("cell")
        .sortWithinPartitions("cell")
        .mapInArrow(find_edges, "source long, target long")
    )


def _assign_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Fingerprint each row and add the key of its component's representative as ``keeper``.

    The joins are salted to handle skew: one fingerprint or component may cover much of the corpus.
    """
    fingerprints_df = materialize(fingerprint_documents(docs, shingle_words))
    min_key = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), *DOCUMENT_KEY))
    row_count = F.count("*").alias("count")
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(min_key.alias("first"), row_count)
    )
    components_df = connected_components(find_spanning_edges(distinct_df, max_distance))
    joined_df = distinct_df.join(
        components_df.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members_df = joined_df.withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    representatives_df = members_df.groupBy("component").agg(
        F.min("first").alias("keeper")
    )
    sizes_df = components_df.groupBy("component").count()
    lookup_df = salted_join(
        members_df,
        representatives_df,
        ["component"],
        spread_by=F.xxhash64("fingerprint"),
        sizes=sizes_df,
    ).select("fingerprint", "keeper")
    row_hash = F.xxhash64(*DOCUMENT_KEY)
    return salted_join(
        fingerprints_df,
        lookup_df,
        ["fingerprint"],
        spread_by=row_hash,
        sizes=distinct_df,
    )


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * bit_counts > len(hashes)


def _bucket_keys(max_distance: int) -> Column:
    """Return the bucket keys of a ``fingerprint``. Any two within ``max_distance`` share a key."""

    def build_coordinate(bit: int) -> str:
        return f"bit_count(fingerprint ^ shiftleft(3L, {bit})) - bit_count(fingerprint)"

    num_bands = max_distance + 2
    bands = [
        ", ".join(map(build_coordinate, range(2 * i, 64, 2 * num_bands)))
        for i in range(num_bands)
    ]
    band_hashes = [
        f"xxhash64({i}, {coordinates})" for i, coordinates in enumerate(bands)
    ]
    return F.array(
        *(F.expr(f"xxhash64({a}, {b})") for a, b in combinations(band_hashes, 2))
    )


def _find_candidate_pairs(
    buckets: np.ndarray, pivot_distances: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs in the same bucket whose coordinates all differ by at most ``max_distance``.

    Sorted by bucket and coordinates, the rows form a trie with one level per pivot. Node pairs are
    expanded only while their coordinates stay within range, so most row pairs are pruned in bulk
    without being enumerated.
    """
    order = np.lexsort((*pivot_distances[::-1], buckets))
    parent_starts = run_start_mask(buckets[order])
    roots, levels = np.arange(parent_starts.sum()), []
    for coordinates in pivot_distances[:, order]:
        child_starts = parent_starts | run_start_mask(coordinates)
        levels.append(_build_trie_level(parent_starts, child_starts, coordinates))
        parent_starts = child_starts
    levels.append(
        _build_trie_level(
            parent_starts, np.ones_like(parent_starts), np.zeros_like(order)
        )
    )

    stack = [(0, roots, roots)]
    while stack:
        depth, a, b = stack.pop()
        if depth == len(levels):
            yield order[a], order[b]
            continue
        child_offsets, keys, is_singleton = levels[depth]
        counts = child_offsets[a + 1] - child_offsets[a]
        a = concat_ranges(child_offsets[a], counts)
        search_keys = np.repeat(b, counts) << 8 | keys[a] & 0xFF
        low = np.maximum(
            np.searchsorted(keys, search_keys - max_distance), a + is_singleton[a]
        )
        counts = np.maximum(
            np.searchsorted(keys, search_keys + max_distance, "right") - low, 0
        )
        a = np.repeat(a, counts)
        b = concat_ranges(low, counts)
        for start in range(0, len(a), _PAIR_BATCH_SIZE):
            chunk = slice(start, start + _PAIR_BATCH_SIZE)
            stack.append((depth + 1, a[chunk], b[chunk]))


def _build_trie_level(
    parent_starts: np.ndarray, child_starts: np.ndarray, coordinates: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build one trie level from the run-start masks of its parent and child nodes.

    Return the offset of each parent's first child, each child's parent and coordinate packed into
    an ascending key, and a mask of the children that contain a single row.
    """
    first_rows = np.flatnonzero(child_starts)
    child_offsets = np.append(
        np.flatnonzero(parent_starts[first_rows]), len(first_rows)
    )
    keys = (np.cumsum(parent_starts[first_rows]) - 1) << 8 | coordinates[first_rows]
    return child_offsets, keys, np.diff(first_rows, append=len(child_starts)) == 1
