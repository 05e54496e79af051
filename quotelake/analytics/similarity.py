"""Approximate nearest neighbor search for instruments across all feeds, using locality-sensitive hashing (LSH).

Random hyperplanes hash vectors at a small angle into the same bucket (Charikar, "Similarity
Estimation Techniques from Rounding Algorithms", 2002). The number of hash tables grows with the
number of instruments, so the tables hold 128-byte signatures instead of full vectors. Their Hamming
distance estimates the angle, and a shortlist of candidates per vector is then rescored by exact cosine
similarity. Full vectors are only shuffled to the buckets where a shortlist may have dropped a peer.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quotelake.analytics.vectors import build_move_vectors
from quotelake.functions import named_columns
from quotelake.operators.calendar import get_trading_days
from quotelake.operators.skew import skew_join, skew_semi_join
from quotelake.operators.tiles import TILE_ROWS, search_tiles
from quotelake.schemas import INSTRUMENT_KEY
from quotelake.storage.scratch import materialize, materialize_with_metrics

NUM_PEERS = 5
COSINE_THRESHOLD = 0.8
TARGET_RECALL = 0.98

_MIN_HASH_BITS = 3
_SIGNATURE_BITS = 1024
_CANDIDATES_PER_PEER = 6
_SEED = 1

_BUCKET_KEY = ["table_no", "bucket"]
_EXPLODE_BUCKETS = "posexplode(buckets) AS (table_no, bucket)"
_MATCH_SCHEMA = "shape string, peer_shape string, similarity double"


def find_similar_instruments(
    quotes: DataFrame,
    num_peers: int = NUM_PEERS,
    threshold: float = COSINE_THRESHOLD,
    recall: float = TARGET_RECALL,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Find each instrument's ``num_peers`` nearest neighbors by exact cosine similarity of intraday moves.

    A pair exactly at the threshold shares a bucket with probability ``recall``; closer pairs are more
    likely to. Identical vectors always collide, so they are deduplicated by hash (``shape``) first.
    """
    vectors = build_move_vectors(quotes, get_trading_days(quotes)).selectExpr(
        "*", "md5(CAST(moves AS string)) AS shape"
    )
    vectors, metrics = materialize_with_metrics(vectors, "vectors", count="count(*)")
    # Keep one extra row because self-matches are removed later.
    representatives = _top_n_per_group(
        vectors, "shape", "feed_id, isin_code", num_peers + 1
    )

    bits, tables = choose_lsh_params(
        metrics["count"], threshold, recall, tile_rows // 2
    )
    unique_vectors = representatives.filter("place = 1").select("shape", "moves")
    schema = (
        "shape string, direction array<double>, signature binary, buckets array<bigint>"
    )
    unique_vectors = materialize(
        unique_vectors.mapInArrow(
            partial(_hash_vectors, bits=bits, tables=tables), schema
        ),
        "shapes",
    )
    similar_pairs = (
        _find_similar_vectors(unique_vectors, num_peers, threshold, tile_rows)
        .union(unique_vectors.selectExpr("shape", "shape", "1D"))
        .groupBy("shape", "peer_shape")
        .agg(*named_columns(similarity="max(similarity)"))
    )

    peer_columns = ["peer_feed_id", "peer_isin_code", "similarity"]
    order_by = "similarity DESC, peer_feed_id, peer_isin_code"
    peers = representatives.selectExpr(
        "shape AS peer_shape", "feed_id AS peer_feed_id", "isin_code AS peer_isin_code"
    )
    top_peers = _top_n_per_group(
        skew_join(similar_pairs, peers, ["peer_shape"]),
        "shape",
        order_by,
        num_peers + 1,
    )
    matches = skew_join(
        vectors.select(*INSTRUMENT_KEY, "shape"),
        top_peers.select("shape", *peer_columns),
        ["shape"],
    ).filter("feed_id != peer_feed_id OR isin_code != peer_isin_code")
    return _top_n_per_group(matches, "feed_id, isin_code", order_by, num_peers).select(
        *INSTRUMENT_KEY, *peer_columns
    )


def choose_lsh_params(
    vector_count: int, threshold: float, recall: float, bucket_rows: int
) -> tuple[int, int]:
    """Return the number of hash bits for buckets of about ``bucket_rows``, and of tables needed for ``recall``."""
    bits = max(_MIN_HASH_BITS, math.ceil(math.log2(max(vector_count / bucket_rows, 1))))
    collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, (
        1
        if collision_prob >= recall
        else math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
    )


def _find_similar_vectors(
    vectors: DataFrame, num_peers: int, threshold: float, tile_rows: int
) -> DataFrame:
    """Return similar vector pairs with their exact cosine similarity.

    A candidate is kept if it could be a top match within the signature's estimation error. If that
    holds for a full shortlist, signatures cannot rank the neighbors, so the vector is flagged as
    ``crowded`` and compared exactly with every member of its buckets. Those neighbors may be as far
    away as the threshold, so all hash tables are searched. Outside these hot buckets, each vector is
    shuffled a fixed number of times.
    """
    max_candidates = _CANDIDATES_PER_PEER * num_peers
    expected_hamming = _SIGNATURE_BITS * math.acos(threshold) / math.pi
    signature_search = partial(
        _find_nearest_signatures,
        count=max_candidates,
        most_differing=expected_hamming + 3 * math.sqrt(expected_hamming),
    )
    estimates = _search_buckets(
        vectors.selectExpr("shape", "signature", _EXPLODE_BUCKETS),
        signature_search,
        tile_rows,
    ).distinct()
    kth_distance = (
        f"max(IF(place <= {num_peers}, differing, 0)) OVER (PARTITION BY shape)"
    )
    candidates = materialize(
        _top_n_per_group(
            estimates.selectExpr("*", "-similarity AS differing"),
            "shape",
            "differing, peer_shape",
            max_candidates,
        )
        .select(
            "shape",
            "peer_shape",
            "place",
            *named_columns(may_win=f"sqrt(differing) <= sqrt({kth_distance}) + 1.25"),
        )
        .filter("may_win"),
        "candidates",
    )

    peer_vectors = vectors.selectExpr(
        "shape AS peer_shape", "direction AS peer_direction"
    )
    cosine = "least(aggregate(zip_with(direction, peer_direction, (a, b) -> a * b), 0D, (a, b) -> a + b), 1)"
    scored = skew_join(candidates, peer_vectors, ["peer_shape"]).join(vectors, "shape")
    scored = scored.select(
        "shape", "peer_shape", *named_columns(similarity=cosine)
    ).filter(f"similarity >= {threshold}D")
    overflow_keys = candidates.filter(f"place = {max_candidates}").select("shape")
    exact_search = partial(_find_nearest_vectors, count=num_peers, threshold=threshold)
    return scored.union(
        _search_buckets(
            _get_hot_bucket_members(vectors, overflow_keys), exact_search, tile_rows
        )
    )


def _get_hot_bucket_members(vectors: DataFrame, overflow_keys: DataFrame) -> DataFrame:
    """Return all members of buckets containing a ``crowded`` vector, since its peers may not be flagged themselves."""
    hot_buckets = (
        skew_semi_join(vectors, overflow_keys, ["shape"])
        .selectExpr(_EXPLODE_BUCKETS)
        .distinct()
    )
    members = (
        skew_semi_join(
            vectors.selectExpr("shape", _EXPLODE_BUCKETS), hot_buckets, _BUCKET_KEY
        )
        .groupBy("shape")
        .agg(*named_columns(places="collect_list(struct(table_no, bucket))"))
        .join(vectors.select("shape", "direction"), "shape")
        .join(overflow_keys.selectExpr("shape", "true AS crowded"), "shape", "left")
        .fillna({"crowded": False})
    )
    return materialize(members, "crowds").selectExpr(
        "shape", "direction", "crowded", "inline(places)"
    )


def _search_buckets(
    bucketed_df: DataFrame, search_fn: partial, tile_rows: int
) -> DataFrame:
    return search_tiles(
        bucketed_df, _BUCKET_KEY, "shape", search_fn, _MATCH_SCHEMA, tile_rows
    )


def _top_n_per_group(
    df: DataFrame, partition_by: str, order_by: str, count: int
) -> DataFrame:
    """Return the top ``count`` rows per group. Spark applies the row number limit in each task before the shuffle."""
    ranked = df.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) AS place",
    )
    return ranked.filter(f"place <= {count}")


def _hash_vectors(
    batches: Iterator[pa.RecordBatch], bits: int, tables: int
) -> Iterator[pa.RecordBatch]:
    def to_list_array(matrix: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
        )

    for batch in batches:
        moves = _to_matrix(batch["moves"])
        vectors, rng = moves / np.linalg.norm(
            moves, axis=1, keepdims=True
        ), np.random.default_rng(_SEED)
        signatures = np.packbits(
            vectors @ rng.standard_normal((moves.shape[1], _SIGNATURE_BITS)) > 0, axis=1
        )
        hyperplanes = rng.standard_normal((tables, moves.shape[1], bits))
        buckets = np.column_stack(
            [
                (vectors @ table_planes > 0) @ (1 << np.arange(bits))
                for table_planes in hyperplanes
            ]
        )
        columns = [
            batch["shape"],
            to_list_array(vectors),
            pa.array(map(bytes, signatures)),
            to_list_array(buckets),
        ]
        yield pa.record_batch(
            columns, names=["shape", "direction", "signature", "buckets"]
        )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists)).reshape(len(lists), -1)


def _find_nearest_signatures(
    left: pa.Table, right: pa.Table, count: int, most_differing: float
) -> pa.Table:
    """Find the nearest signatures, using negative Hamming distance as the similarity."""

    def unpack_signs(tile: pa.Table) -> np.ndarray:
        bits = np.unpackbits(
            np.frombuffer(b"".join(tile["signature"].to_pylist()), np.uint8)
        )
        return 2 * bits.reshape(-1, _SIGNATURE_BITS).astype(np.float32) - 1

    return _select_top_matches(
        left,
        right,
        (unpack_signs(left) @ unpack_signs(right).T - _SIGNATURE_BITS) / 2,
        count,
        -most_differing,
    )


def _find_nearest_vectors(
    left: pa.Table, right: pa.Table, count: int, threshold: float
) -> pa.Table:
    """Find exact cosine matches for ``crowded`` vectors. The rest are covered by their candidate shortlists."""
    combined = pa.concat_tables([left, right])
    vectors = _to_matrix(combined["direction"])
    matches = _select_top_matches(
        left,
        right,
        np.minimum(vectors[: len(left)] @ vectors[len(left) :].T, 1.0),
        count,
        threshold,
    )
    return matches.filter(
        pc.is_in(matches["shape"], combined["shape"].filter(combined["crowded"]))
    )


def _select_top_matches(
    left: pa.Table, right: pa.Table, scores: np.ndarray, count: int, min_score: float
) -> pa.Table:
    """Select each vector's top matches in the other tile. Its global top matches are a subset of the per-tile ones."""

    def select_top_k(
        queries: pa.Table, candidates: pa.Table, scores: np.ndarray
    ) -> pa.Table:
        columns = np.argpartition(-scores, min(count, len(candidates)) - 1, axis=1)[
            :, :count
        ]
        rows, positions = np.nonzero(
            np.take_along_axis(scores, columns, axis=1) >= min_score
        )
        columns = columns[rows, positions]
        match_arrays = [
            queries["shape"].take(rows),
            candidates["shape"].take(columns),
            scores[rows, columns].astype(float),
        ]
        return pa.table(match_arrays, names=["shape", "peer_shape", "similarity"])

    if left is right:
        np.fill_diagonal(scores, -np.inf)
        return select_top_k(left, left, scores)
    return pa.concat_tables(
        [select_top_k(left, right, scores), select_top_k(right, left, scores.T)]
    )
