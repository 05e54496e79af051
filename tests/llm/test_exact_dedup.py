from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quotelake.llm import queries, sql
from quotelake.llm.exact_dedup import (
    _sort_and_mark_duplicates,
    drop_exact_duplicates,
    find_exact_duplicates,
    normalize_case_and_whitespace,
    normalize_identity,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents,
    sort_rows,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_matches_sql, make_df, values


def brute_force_dedup(rows, select_id):
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = select_id(
            (doc_id for doc_id in ids if doc_id is not None), default=None
        )
        for index, doc_id in enumerate(ids):
            yield doc_id, keep_id, len(ids), index == ids.index(keep_id), sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize(
    "keep, pick, slices",
    [("smallest", min, 1), ("smallest", min, 40), ("largest", max, 5)],
)
def test_edge_cases_match_brute_force(spark, keep, pick, slices):
    docs_df = make_edge_case_documents(spark)
    expected = sort_rows(brute_force_dedup(make_edge_case_rows(), pick))
    assert values(find_exact_duplicates(docs_df, keep=keep, slices=slices)) == expected
    deduped_df = drop_exact_duplicates(docs_df, keep=keep, slices=slices)
    assert deduped_df.dtypes == docs_df.dtypes and set(values(deduped_df, "slice")) == {
        "theirs"
    }
    assert values(deduped_df, "doc_id") == [row[0] for row in expected if row[3]]


def test_skewed_group_is_split_across_tasks_and_keeps_one_row(spark):
    rows = [
        (n, "a shared opening of many bytes " + generate_text(n % 2 and n, 5), "", "")
        for n in range(900)
    ]
    docs_df = make_df(spark, DOCUMENT_SCHEMA, [*rows, (None, *rows[0][1:])])
    slice_sizes = values(
        _sort_and_mark_duplicates(docs_df, normalize_identity, "largest", 12)
        .groupBy("slice")
        .count(),
        "count",
    )
    assert len(slice_sizes) == 12 and max(slice_sizes) < 150
    assert values(
        find_exact_duplicates(docs_df, keep="largest", slices=12)
    ) == sort_rows(brute_force_dedup(docs_df.collect(), max))
    assert values(drop_exact_duplicates(docs_df, slices=12), "doc_id") == [
        0,
        *range(1, 900, 2),
    ]


def test_compares_full_text_on_hash_collision(spark, monkeypatch):
    monkeypatch.setattr(
        "quotelake.llm.exact_dedup._hash_bytes", lambda value: F.lit(bytes(8))
    )
    docs_df = make_documents(spark, ["x" * 40 + suffix for suffix in "abcabca"])
    assert values(find_exact_duplicates(docs_df, slices=3), "keep_id") == [
        0,
        0,
        0,
        1,
        1,
        2,
        2,
    ]


def test_deduplicates_on_normalized_text_and_preserves_original(spark):
    docs_df = make_documents(spark, [" Hello\n World", "hello world ", "hello, world"])
    deduped_df = drop_exact_duplicates(docs_df, normalize=normalize_case_and_whitespace)
    assert values(deduped_df, "doc_id", "text") == [
        (0, " Hello\n World"),
        (2, "hello, world"),
    ]


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    marked_df = _sort_and_mark_duplicates(
        make_documents(spark, list("abcabc")), normalize_identity, "smallest", 3
    )
    plan = marked_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_handles_empty_input_and_rejects_invalid_keep_option(spark):
    empty_df = make_documents(spark, [])
    assert (
        find_exact_duplicates(empty_df).isEmpty()
        and drop_exact_duplicates(empty_df).isEmpty()
    )
    with pytest.raises(ValueError, match="keep"):
        find_exact_duplicates(empty_df, keep="newest")


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_sql(
        queries.exact_copies(spark, data_dir),
        sql.EXACT_COPIES,
        data_dir,
        tables=["documents"],
    )
