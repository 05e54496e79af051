"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Two fingerprints that differ in at most k bits differ in at most k blocks. Joining on every
combination of all but k blocks therefore puts each near-duplicate pair in at least one bucket, where
its Hamming distance is verified (Manku, Jain and Das Sarma, 2007). Oversized buckets are split the
same way on their remaining bits, which bounds bucket size without losing matches. Identical
fingerprints are deduplicated first, and tasks emit edges as a spanning forest, so nothing grows
quadratically with cluster size.

Edge cases: null, empty and blank texts have no words. They get fingerprint 0 and are matched like
any other text. Long texts are hashed in chunks, without truncation. Every row is returned, including
duplicates, and a component's id is null only if all of its document ids are null. Other columns are
ignored. Empty input produces an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quotelake.functions import named_columns
from quotelake.llm.batches import map_texts
from quotelake.llm.corpus import alias_passthrough_columns
from quotelake.operators.components import connected_components
from quotelake.operators.skew import skew_join
from quotelake.storage.scratch import materialize

HASH_SEED = 42

# Each join key uses three of the k + 3 blocks. At k = 2 that gives ten keys of 38 or 39 bits, so random
# collisions stay below one per document up to about 50 billion documents.
_KEY_BLOCKS = 3
_STRETCH = re.compile(rb".{1,262144}\S*", re.DOTALL)


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash, with each bit set if it is set in over half of the shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A shingle is ``shingle_words`` words joined
    by spaces, or all words if there are fewer. Every shingle, including repeats, is hashed with XXH64.
    """
    bit_counts, num_shingles, words = np.zeros(64, np.int64), 0, []
    for chunk in _STRETCH.finditer(text):
        words += chunk[0].lower().split()
        shingle_size = (
            min(shingle_words, len(words))
            if num_shingles == 0 and chunk.end() == len(text)
            else shingle_words
        )
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_size)))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
        words = words[len(hashes) :]
    return int.from_bytes(np.packbits(2 * bit_counts > num_shingles), signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``."""

    def hash_batch(texts: pa.Array) -> dict[str, list[int]]:
        return {
            "fingerprint": [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        }

    return map_texts(docs, hash_batch, "fingerprint bigint")


def find_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component."""
    return group_fingerprints(
        materialize(fingerprints(docs, shingle_words), "fingerprints"), max_distance
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate by keeping the row with the minimum id in each component, preserving all columns.

    If several rows share that id, one is kept. Rows with a null id cannot be distinguished, so all are kept.
    """
    clustered = find_near_duplicates(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    id_stats = clustered.groupBy("doc_id").agg(
        *named_columns(rows="count(*)", leads="bool_or(doc_id = component_id)")
    )
    duplicate_ids = materialize(
        id_stats.filter("doc_id IS NOT NULL AND (rows > 1 OR NOT leads)"), "near-copies"
    )
    aliased = alias_passthrough_columns(docs, "doc_id", "text")
    deduplicated = aliased.join(duplicate_ids, "doc_id", "left_anti")
    if not (tied_ids := duplicate_ids.filter("leads")).isEmpty():
        row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
        first_per_id = (
            aliased.join(tied_ids, "doc_id", "left_semi")
            .withColumn("number", row_number)
            .filter("number = 1")
        )
        deduplicated = deduplicated.unionByName(first_per_id.drop("number"))
    return deduplicated.select(*aliased.columns).toDF(*docs.columns)


def group_fingerprints(
    doc_fingerprints: DataFrame, max_distance: int, max_bucket_size: int = 512
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``."""
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            *named_columns(least_id="min(doc_id)")
        ),
        "distinct-prints",
    )
    edges = link_similar_fingerprints(
        nodes.select("fingerprint"), max_distance, max_bucket_size
    )
    roots = connected_components(edges, [], "fingerprint", "other").withColumnRenamed(
        "node", "fingerprint"
    )
    nodes_with_root = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    nodes_with_root = materialize(nodes_with_root, "components")
    component_ids = nodes_with_root.groupBy("root").agg(
        *named_columns(component_id="min(least_id)")
    )
    node_components = skew_join(nodes_with_root, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return skew_join(doc_fingerprints, node_components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def link_similar_fingerprints(
    nodes: DataFrame, max_distance: int, max_bucket_size: int
) -> DataFrame:
    """Return edges (``fingerprint``, ``other``) between the distinct fingerprints in ``nodes``.

    The edges yield the same connected components as all pairs within ``max_distance`` would.
    """
    if not 0 <= max_distance < max_bucket_size.bit_length():
        raise ValueError(
            "the bucket limit must be at least 2 to the power of the distance"
        )
    masks = _extend_mask(0, max_distance, _KEY_BLOCKS)
    bucketed = nodes.withColumn("mask", F.explode(F.lit(masks).cast("array<bigint>")))
    edges = None
    while True:
        bucketed = bucketed.withColumn(
            "blocks", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        bucket_sizes = bucketed.groupBy("mask", "blocks").count().filter("count > 1")
        candidates = materialize(
            skew_join(bucketed, bucket_sizes, ["mask", "blocks"]), "buckets"
        )
        buckets = candidates.filter(F.col("count") <= max_bucket_size).groupBy(
            "mask", "blocks"
        )
        new_edges = _verify_candidates(
            buckets.agg(F.collect_list("fingerprint").alias("members")), max_distance
        )
        edges = new_edges if edges is None else edges.unionByName(new_edges)

        oversized = candidates.filter(F.col("count") > max_bucket_size)
        extended_masks = {
            mask: _extend_mask(mask, max_distance, 1)
            for (mask,) in oversized.select("mask").distinct().collect()
        }
        if not extended_masks:
            # A retried task may emit a different spanning forest. Materialize so each task's edges are used atomically.
            return materialize(edges, "links")
        mask_lookup = nodes.sparkSession.createDataFrame(
            pa.table({"mask": [*extended_masks], "finer": [*extended_masks.values()]})
        )
        bucketed = oversized.join(F.broadcast(mask_lookup), "mask").selectExpr(
            "fingerprint", "explode(finer) AS mask"
        )
        bucketed = bucketed.distinct()


def _extend_mask(mask: int, max_distance: int, num_key_blocks: int) -> list[int]:
    """Split the unset bits into blocks and extend ``mask`` with each combination that omits ``max_distance`` of them."""
    unset_bits = [bit for bit in range(64) if not mask >> bit & 1]
    num_blocks = num_key_blocks + max_distance
    blocks = [
        sum(
            1 << bit if bit < 63 else -(1 << bit)
            for bit in unset_bits[start::num_blocks]
        )
        for start in range(num_blocks)
    ]
    return [
        mask | sum(key_blocks) for key_blocks in combinations(blocks, num_key_blocks)
    ]


def _verify_candidates(buckets: DataFrame, max_distance: int) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 2048):
                yield _find_spanning_edges(
                    batch["members"][start : start + 2048], max_distance
                )

    return buckets.select("members").mapInArrow(
        verify_batches, "fingerprint bigint, other bigint"
    )


def _find_spanning_edges(buckets: pa.ListArray, max_distance: int) -> pa.RecordBatch:
    """Compare all pairs in each bucket by increasing offset, and return a spanning forest of the matches."""
    members = buckets.flatten().to_numpy()
    bucket_indices = buckets.value_parent_indices().to_numpy()
    unique_fingerprints, nodes = np.unique(members, return_inverse=True)
    roots = np.arange(len(unique_fingerprints))
    bucket_indices = np.append(bucket_indices, -1)
    left, offset = np.arange(len(members)), 1
    while len(left := left[bucket_indices[left] == bucket_indices[left + offset]]):
        matches = left[
            np.bitwise_count((members[left] ^ members[left + offset]).view(np.uint64))
            <= max_distance
        ]
        roots = _union_components(roots, nodes[matches], nodes[matches + offset])
        offset += 1
    is_non_root = roots != np.arange(len(roots))
    return pa.record_batch(
        {
            "fingerprint": unique_fingerprints[is_non_root],
            "other": unique_fingerprints[roots[is_non_root]],
        }
    )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the given pairs with union-find and return each node's root, the minimum node in its component."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
