import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from quotelake.llm import queries
from quotelake.llm.corpus import read_table
from quotelake.llm.mixing import MixtureConfig, sample_mixture, plan_mixture, word_count
from tests.llm.corpora import (
    make_documents,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import make_df, values

SIZED_DOCUMENT_SCHEMA = "doc_id bigint, lang string, source string, n bigint"
DOMAIN_MIXTURE = MixtureConfig(
    domains={"web": ("blog", "forum"), "books": ("novel",)},
    domain_weights={"web": 3, "books": 1},
)


@pytest.mark.parametrize(
    "changes, budgets",
    [
        ({"budget_tokens": 80}, [30, 15, 15, 20]),
        ({"budget_tokens": 240}, [90, 20, 70, 60]),
        ({"budget_tokens": 400}, [180, 20, 100, 100]),
        ({"budget_tokens": 800}, [200, 20, 100, 480]),
        ({"budget_tokens": 9999, "max_epochs": 2}, [400, 40, 200, 2000]),
        ({"budget_tokens": 400, "language_weights": {"de": 0}}, [0, 20, 100, 280]),
    ],
    ids=[
        "no shortage",
        "source short",
        "language short",
        "domain short",
        "all short",
        "weight of zero",
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    spark, changes, budgets
):
    leaves = [
        (1, "de", "blog", 200),
        (2, "en", "blog", 20),
        (3, "en", "forum", 100),
        (4, "en", "novel", 1000),
    ]
    plan_df = plan_mixture(
        make_df(spark, SIZED_DOCUMENT_SCHEMA, leaves),
        replace(DOMAIN_MIXTURE, **changes),
        F.col("n"),
    )
    assert [
        budget for *_, budget in values(plan_df, "language", "origin", "budget")
    ] == budgets


def test_each_leaf_samples_in_seeded_order_until_budget_is_met(spark):
    rng = random.Random(6)
    sources = rng.choices(["blog", "forum", "novel", "unlisted"], [30, 5, 1, 2], k=1500)
    docs_df = make_df(
        spark,
        SIZED_DOCUMENT_SCHEMA,
        [
            (doc_id, rng.choice(["en", "de"]), source, rng.randint(1, 99))
            for doc_id, source in enumerate(sources)
        ],
    )
    config = replace(DOMAIN_MIXTURE, budget_share=0.7, max_epochs=4, seed=11)
    candidates = docs_df.selectExpr("*", "explode(sequence(0, 3)) AS epoch")
    candidates = candidates.orderBy(
        "epoch", F.expr("xxhash64(11L, epoch, doc_id)")
    ).collect()
    remaining_budgets = {
        (row.language, row.origin): row.budget
        for row in plan_mixture(docs_df, config, F.col("n")).collect()
    }
    expected = []
    for row in candidates:
        if remaining_budgets[row.lang, row.source] > 0:
            remaining_budgets[row.lang, row.source] -= row.n
            expected.append((row.doc_id, row.epoch))
    assert {epoch for _, epoch in expected} == {0, 1, 2, 3}
    assert values(
        sample_mixture(docs_df.repartition(5), config, F.col("n")), "doc_id", "epoch"
    ) == sorted(expected)
    assert values(
        sample_mixture(docs_df, replace(config, seed=12), F.col("n")), "doc_id", "epoch"
    ) != sorted(expected)


def test_upsampling_edge_case_rows_preserves_columns(spark):
    docs_df = make_edge_case_documents(spark)
    mixed_df = sample_mixture(docs_df, MixtureConfig(budget_share=2, max_epochs=2))
    assert mixed_df.columns == [*docs_df.drop("epoch").columns, "epoch"]
    expected = Counter(
        (*row, "theirs", epoch) for row in make_edge_case_rows() for epoch in (0, 1)
    )
    assert (
        Counter(values(mixed_df, "doc_id", "text", "lang", "source", "cutoff", "epoch"))
        == expected
    )
    assert (
        sample_mixture(
            docs_df, MixtureConfig(budget_share=0.5), epoch_column=None
        ).dtypes
        == docs_df.dtypes
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert (
        sample_mixture(make_documents(spark, []), DOMAIN_MIXTURE).isEmpty()
        and sample_mixture(make_documents(spark, [None, ""]), DOMAIN_MIXTURE).isEmpty()
    )
    with pytest.raises(ValueError):
        MixtureConfig(source_weights={"blog": -1})


def test_query_meets_token_budget_without_python_udfs(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    total_tokens = (
        read_table(spark, data_dir, "documents").select(F.sum(word_count())).first()[0]
    )
    mixed_df = queries.mixed_sources(spark, data_dir)
    assert 0.8 <= mixed_df.select(F.sum("n_tokens")).first()[0] / total_tokens < 0.83
    books_df = mixed_df.filter(F.col("source").isin(*queries.MIXTURE.domains["books"]))
    assert books_df.select(F.sum("n_tokens")).first()[
        0
    ] / total_tokens == pytest.approx(0.8 * 20 / 95, abs=0.01)
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()
