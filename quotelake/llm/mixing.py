"""Weighted source mixing with hierarchical token budgets, using only DataFrame operations.

A token budget is allocated top-down over a tree of domains, languages and sources. Siblings split
their parent's budget by weight. Budget that a node cannot use, even at ``max_epochs``, is
redistributed to its siblings, and returns to an ancestor only once they are all at capacity.

Each leaf repeats its documents over epochs, each in a seeded order, and takes the shortest prefix
that reaches its budget. The order only matters for finding the cutoff of the final, partial epoch.
That cutoff is computed from token sums over ranges of the sampling key, so documents are only
filtered and no leaf is ever sorted or moved into a single task.

Edge cases: a null language or source is treated as an empty string and forms a regular leaf. A null
or empty text has zero tokens and is sampled along with its epoch. Texts are never truncated, so a
leaf may exceed its budget by less than one document. Duplicate rows all count, and rows in a leaf
with the same id, including null, are selected or dropped together. The epoch column replaces any
column of the same name, and all others pass through. Empty input gives an empty result.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotelake.functions import named_columns
from quotelake.llm.corpus import WORD_PATTERN, alias_passthrough_columns, text_or_empty
from quotelake.operators.skew import skew_join
from quotelake.storage.scratch import materialize

_LEVELS = ("domain", "language", "origin")
_LEAF_KEY = ["language", "origin"]


@dataclass(frozen=True)
class MixtureConfig:
    """Source hierarchy, weights and budget. Weights are relative among siblings and default to 1.

    ``domains`` maps each domain to its sources; unlisted sources belong to "other". The budget is
    ``budget_tokens`` if set, and otherwise ``budget_share`` times the corpus's token count.
    """

    domains: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    budget_tokens: int | None = None
    budget_share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        weights = [
            weight
            for level_weights in self.weights.values()
            for weight in level_weights.values()
        ]
        if (
            min(
                self.budget_tokens or 0,
                self.budget_share,
                self.max_epochs - 1,
                *weights,
            )
            < 0
        ):
            raise ValueError(
                "weights and budgets must not be negative, and there must be an epoch"
            )

    @property
    def weights(self) -> dict[str, Mapping[str, float]]:
        return dict(
            zip(
                _LEVELS,
                (self.domain_weights, self.language_weights, self.source_weights),
            )
        )


def word_count() -> Column:
    """Count the words in ``text``. Used as the default token count."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")


def sample_mixture(
    docs: DataFrame,
    config: MixtureConfig,
    token_count: Column | None = None,
    epoch_column: str | None = "epoch",
) -> DataFrame:
    """Sample the mixture, returning one row per document for each epoch that includes it.

    ``docs`` must have ``doc_id``, ``lang`` and ``source``. ``token_count`` is each row's size and defaults
    to its word count. Zero-based epoch numbers are written to ``epoch_column`` unless it is None.
    """
    cutoffs_df = plan_mixture(docs, config, token_count).select(
        *_LEAF_KEY, "full_epochs", "cutoff"
    )
    aliased_df = alias_passthrough_columns(docs, "doc_id", "lang", "source")
    num_epochs = f"full_epochs + IF({_sampling_key(config)} <= cutoff, 1, 0)"
    sampled_df = skew_join(
        aliased_df.select("*", *_leaf_key_columns()), cutoffs_df, _LEAF_KEY
    ).select(
        *aliased_df.columns,
        *named_columns(
            epoch=f"explode(IF({num_epochs} > 0, sequence(0, {num_epochs} - 1), NULL))"
        ),
    )
    output_cols = [
        F.col(alias).alias(name)
        for alias, name in zip(aliased_df.columns, docs.columns)
        if name != epoch_column
    ]
    return sampled_df.select(
        *output_cols, *([F.col("epoch").alias(epoch_column)] if epoch_column else [])
    )


def plan_mixture(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Compute ``tokens``, ``budget`` and ``full_epochs`` for each leaf (``domain``, ``language``, ``origin``).

    ``cutoff`` is the largest sampling key in the final partial epoch, or null if there is no partial epoch.
    """
    size = F.greatest(
        word_count() if token_count is None else token_count.cast("bigint"), F.lit(0)
    )
    sizes_df = materialize(
        docs.select("doc_id", *_leaf_key_columns(), size.alias("size")), "sizes"
    )
    leaves_df = materialize(
        sizes_df.groupBy(*_LEAF_KEY).agg(
            *named_columns(documents="count(*)", tokens="sum(size)")
        ),
        "leaves",
    )
    leaves_df = _allocate_budgets(leaves_df, config).select(
        "*",
        *named_columns(
            full_epochs="int(budget div greatest(tokens, 1))",
            wanted="budget % greatest(tokens, 1)",
        ),
    )
    leaves_df = materialize(leaves_df, "budgets")

    # Bucket a leaf of n documents into about sqrt(n) sampling-key ranges of about sqrt(n) documents each.
    keyed_df = skew_join(sizes_df, leaves_df.filter("wanted > 0"), _LEAF_KEY).select(
        "*", *named_columns(draw=_sampling_key(config))
    )
    keyed_df = keyed_df.select(
        "*",
        *named_columns(draw_range="shiftright(draw, 63 - int(log2(documents) / 2))"),
    )
    cutoff_range_df = _find_budget_cutoff(keyed_df, "draw_range")
    cutoff_key_df = _find_budget_cutoff(
        skew_join(keyed_df.drop("wanted"), cutoff_range_df, [*_LEAF_KEY, "draw_range"]),
        "draw",
    )
    cutoffs_df = cutoff_key_df.selectExpr(*_LEAF_KEY, "draw AS cutoff")
    return materialize(
        leaves_df.drop("wanted").join(cutoffs_df, _LEAF_KEY, "left"), "mixture"
    )


def _allocate_budgets(leaves_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Allocate the budget top-down by weighted max-min fairness (water-filling), one tree level at a time.

    Each sibling gets ``min(capacity, weight * scale)``, with the scale chosen so that allocations sum
    to the parent's budget. With siblings ordered by capacity / weight, that scale is the maximum of
    (budget - capacity of preceding siblings) / (weight of remaining siblings).
    """
    source_to_domain = {
        source: domain
        for domain, sources in config.domains.items()
        for source in sources
    }
    weights = {
        level: _lookup_or_default(config.weights[level], level, 1.0).cast("double")
        for level in _LEVELS
    }
    capacity = F.when(
        F.least(*weights.values()) > 0, F.col("tokens") * config.max_epochs
    ).otherwise(0)
    leaves_df = leaves_df.withColumn(
        "domain", _lookup_or_default(source_to_domain, "origin", "other")
    ).withColumn("capacity", capacity)

    budgets_df = None
    for depth, level in enumerate(_LEVELS):
        parent_keys = list(_LEVELS[:depth])
        sibling_window = Window.partitionBy(*parent_keys)
        nodes_df = leaves_df.groupBy(*parent_keys, level).agg(
            *named_columns(
                documents="sum(documents)",
                tokens="sum(tokens)",
                capacity="sum(capacity)",
            )
        )
        if budgets_df is not None:
            nodes_df = nodes_df.join(
                budgets_df.select(*parent_keys, "budget"), parent_keys
            )
        elif config.budget_tokens is not None:
            nodes_df = nodes_df.withColumn("budget", F.lit(config.budget_tokens))
        else:
            nodes_df = nodes_df.withColumn(
                "budget", F.sum("tokens").over(sibling_window) * config.budget_share
            )
        saturation_order = [F.try_divide("capacity", weights[level]), F.col(level)]
        preceding_capacity = F.sum("capacity").over(
            sibling_window.orderBy(*saturation_order)
        ) - F.col("capacity")
        remaining_weight = F.sum(weights[level]).over(
            sibling_window.orderBy(*(key.desc() for key in saturation_order))
        )
        budgets_df = nodes_df.withColumn(
            "budget",
            F.try_divide(F.col("budget") - preceding_capacity, remaining_weight),
        ).withColumn(
            "budget",
            F.least("capacity", weights[level] * F.max("budget").over(sibling_window)),
        )
    return budgets_df.selectExpr(
        *_LEVELS, "documents", "tokens", "bigint(round(budget)) AS budget"
    )


def _find_budget_cutoff(keyed_df: DataFrame, order_col: str) -> DataFrame:
    """Return each leaf's ``order_col`` value where cumulative tokens reach ``wanted``, and the tokens needed from it."""
    totals_df = keyed_df.groupBy(*_LEAF_KEY, "wanted", order_col).agg(
        *named_columns(size="sum(size)")
    )
    preceding_tokens = F.sum("size").over(
        Window.partitionBy(*_LEAF_KEY).orderBy(order_col)
    ) - F.col("size")
    remaining_df = totals_df.withColumn("wanted", F.col("wanted") - preceding_tokens)
    return remaining_df.filter("wanted BETWEEN 1 AND size").select(
        *_LEAF_KEY, order_col, "wanted"
    )


def _leaf_key_columns() -> list[Column]:
    return named_columns(
        language="coalesce(string(lang), '')", origin="coalesce(string(source), '')"
    )


def _sampling_key(config: MixtureConfig) -> str:
    """Return the SQL for the seeded hash that orders documents in their leaf's final epoch."""
    return f"xxhash64({config.seed}L, full_epochs, doc_id)"


def _lookup_or_default(
    mapping: Mapping[str, object], key_col: str, default: object
) -> Column:
    if not mapping:
        return F.lit(default)
    lookup_map = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.coalesce(F.try_element_at(lookup_map, key_col), F.lit(default))
