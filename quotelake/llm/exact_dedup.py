"""Sort-based exact deduplication, using only DataFrame operations.

Normalized texts are range-partitioned on sampled splitters. Each task sorts its partition, spilling
if needed, and compares each full text with the previous one, so hash collisions cannot cause false
matches. Texts are shuffled once.

The partition key consists of a text prefix, the text's hash and a hash of the id. This keeps
splitters small and lets a very large duplicate group spread across many tasks. The few runs of equal
texts at a partition boundary are merged afterwards, again by comparing full texts.

Edge cases: null text equals empty text, and texts of any length are deduplicated. Repeated rows are
ordinary duplicates, and exactly one row per group is kept, even if ids tie. A row with a null id is
kept only if all ids in its group are null. Other columns do not affect matching. Empty input gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import named_columns
from quotelake.llm.corpus import (
    alias_passthrough_columns,
    get_shuffle_partitions,
    text_or_empty,
)
from quotelake.llm.splitters import Splitters
from quotelake.storage.scratch import materialize

Normalizer = Callable[[Column], Column]

_PREFIX_BYTES = 24
_HASH_BYTES = 8


def normalize_identity(text: Column) -> Column:
    """Return the text unchanged, so only identical texts match."""
    return text


def normalize_case_and_whitespace(text: Column) -> Column:
    """Lowercase the text, then collapse and trim whitespace."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def find_exact_duplicates(
    docs: DataFrame,
    *,
    normalize: Normalizer = normalize_identity,
    keep: str = "smallest",
    slices: int | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, its group's ``keep_id`` and ``group_size``, ``kept`` and ``text_sha256``.

    ``keep`` selects whether the "smallest" or "largest" id in each duplicate group is kept. ``slices``
    is the number of sort partitions and defaults to the session's shuffle partition count.
    """
    sorted_df = _sort_and_mark_duplicates(
        docs.select("doc_id", "text"), normalize, keep, slices
    )
    run_start = F.max(F.when(F.col("leads"), F.col("position"))).over(
        Window.partitionBy("slice").orderBy("position")
    )
    run_window = Window.partitionBy("slice", "run")
    marked_df = (
        sorted_df.withColumn("text_sha256", F.sha2("content", 256))
        .withColumn("run", run_start)
        .select(
            *("doc_id", "slice", "run", "leads", "edge_content", "text_sha256"),
            F.max(F.when(F.col("leads"), F.col("doc_id")))
            .over(run_window)
            .alias("run_keep_id"),
            F.count("*").over(run_window).alias("run_size"),
        )
    )
    marked_df = materialize(marked_df, "copies")
    group_window = Window.partitionBy("edge_content")
    merged_runs_df = _resolve_boundary_runs(marked_df, keep).select(
        *("slice", "run", "wins"),
        F.max(F.when(F.col("wins"), F.col("doc_id")))
        .over(group_window)
        .alias("united_keep_id"),
        F.sum("run_size").over(group_window).alias("united_size"),
    )
    return marked_df.join(F.broadcast(merged_runs_df), ["slice", "run"], "left").select(
        "doc_id",
        *named_columns(
            keep_id="coalesce(united_keep_id, run_keep_id)",
            group_size="coalesce(united_size, run_size)",
            kept="leads AND wins IS NOT FALSE",
        ),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    normalize: Normalizer = normalize_identity,
    keep: str = "smallest",
    slices: int | None = None,
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, carrying all columns through the same sort."""
    aliased_df = alias_passthrough_columns(docs, "doc_id", "text")
    candidates_df = _sort_and_mark_duplicates(
        aliased_df, normalize, keep, slices
    ).filter("leads")
    candidates_df = materialize(
        candidates_df.select(*aliased_df.columns, "slice", "position", "edge_content"),
        "distinct",
    )
    boundary_duplicates_df = (
        _resolve_boundary_runs(candidates_df, keep)
        .filter("NOT wins")
        .select("slice", "position")
    )
    deduped_df = candidates_df.join(
        F.broadcast(boundary_duplicates_df), ["slice", "position"], "left_anti"
    )
    return deduped_df.select(*aliased_df.columns).toDF(*docs.columns)


def _sort_and_mark_duplicates(
    df: DataFrame, normalize: Normalizer, keep: str, slices: int | None
) -> DataFrame:
    """Range-partition and sort rows, setting ``leads`` on the first row of each run of equal ``content``.

    If a run may continue in another partition, its first row also stores the content in ``edge_content``.
    """
    sort_window = Window.partitionBy("slice").orderBy("content", _keep_order(keep))
    content = normalize(text_or_empty()).cast("binary")
    prefix = F.rpad(F.substring(content, 1, _PREFIX_BYTES), _PREFIX_BYTES, F.lit(b"\0"))
    partition_key = F.concat(prefix, _hash_bytes(content), _hash_bytes(F.col("doc_id")))
    splitters = Splitters.sample(
        df, partition_key, slices or get_shuffle_partitions(df.sparkSession)
    )

    def strip_id_hash(key: Column) -> Column:
        return F.substring(key, 1, _PREFIX_BYTES + _HASH_BYTES)

    boundary_keys = [
        strip_id_hash(splitters.start_of(F.col("slice") + offset)) for offset in (0, 1)
    ]
    return (
        df.withColumn("route", partition_key)
        .withColumn("slice", splitters.slice_of(F.col("route")))
        .select(
            *df.columns,
            "slice",
            strip_id_hash(F.col("route")).isin(*boundary_keys).alias("at_edge"),
        )
        .repartitionById(splitters.slices, "slice")
        .withColumn("content", content)
        .select(
            "*",
            F.row_number().over(sort_window).alias("position"),
            (~F.lag("content").over(sort_window).eqNullSafe(F.col("content"))).alias(
                "leads"
            ),
        )
        .withColumn(
            "edge_content", F.when(F.col("leads") & F.col("at_edge"), F.col("content"))
        )
    )


def _resolve_boundary_runs(marked_df: DataFrame, keep: str) -> DataFrame:
    """Return the first row of each boundary run (at most two per partition); ``wins`` marks the one kept per group."""
    keep_window = Window.partitionBy("edge_content").orderBy(_keep_order(keep), "slice")
    return marked_df.filter("edge_content IS NOT NULL").withColumn(
        "wins", F.row_number().over(keep_window) == 1
    )


def _keep_order(keep: str) -> Column:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    return (
        F.asc_nulls_last("doc_id")
        if keep == "smallest"
        else F.desc_nulls_last("doc_id")
    )


def _hash_bytes(value: Column) -> Column:
    return F.unhex(F.lpad(F.hex(F.xxhash64(value)), 2 * _HASH_BYTES, "0"))
