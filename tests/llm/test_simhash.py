import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64

from quotelake.llm import queries, simhash
from quotelake.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicates,
)
from tests.llm.corpora import (
    make_documents,
    sort_rows,
    make_edge_case_documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import make_df, values


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def all_pairs_components(ids, fingerprints, max_distance):
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.array([np.inf if doc_id is None else doc_id for doc_id in ids])
    while not np.array_equal(
        next_labels := np.where(adjacency, labels, np.inf).min(axis=1), labels
    ):
        labels = next_labels
    return [None if np.isinf(doc_id) else int(doc_id) for doc_id in labels]


def test_edge_cases_match_brute_force(spark):
    ids, texts, *_ = zip(*make_edge_case_rows())
    fingerprints = [reference_fingerprint(text) for text in texts]
    expected = zip(
        ids,
        map(to_signed_int64, fingerprints),
        all_pairs_components(ids, fingerprints, 2),
    )
    assert values(find_near_duplicates(make_edge_case_documents(spark))) == sort_rows(
        expected
    )


def test_fingerprint_is_independent_of_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(simhash, "_STRETCH", re.compile(rb".{1,3}\S*", re.DOTALL))
    for text in ("one", "one         two       ", "a b c      ", generate_text(1)):
        assert simhash.fingerprint(text.encode()) == to_signed_int64(
            reference_fingerprint(text)
        )


@pytest.mark.parametrize(
    "distance, bucket_limit", [(0, 512), (2, 512), (2, 16), (3, 64)]
)
def test_components_match_brute_force_for_dense_clusters_and_chains(
    spark, distance, bucket_limit
):
    rng = random.Random(distance)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [0, 1, 5, 6, 10, 11, 15, 16, 20, 21, 25, 33, 47, 63]
    fingerprints = [
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randrange(8)))
        for _ in range(300)
    ]
    for _ in range(200):
        fingerprints.append(
            fingerprints[-1]
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([1, 2, 2, 2, 2, 3, 4]))
            )
        )
    ids = rng.sample(range(len(fingerprints)), len(fingerprints))
    fingerprints_df = make_df(
        spark,
        "doc_id bigint, fingerprint bigint",
        zip(ids, map(to_signed_int64, fingerprints)),
    )
    actual = values(
        group_fingerprints(fingerprints_df, distance, bucket_limit),
        "doc_id",
        "component_id",
    )
    assert actual == sorted(zip(ids, all_pairs_components(ids, fingerprints, distance)))


def test_dense_cluster_produces_few_edges_per_fingerprint(spark):
    cluster_df = spark.range(4096).toDF("fingerprint")
    assert 4095 <= link_similar_fingerprints(cluster_df, 2, 512).count() <= 10 * 4096


def test_keeps_one_row_per_component_and_preserves_columns(spark):
    docs_df = make_edge_case_documents(spark)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes and set(values(deduped_df, "leads")) == {
        "theirs"
    }
    assert values(deduped_df, "doc_id") == [
        -5,
        0,
        *range(4, 11),
        *range(100, 112),
        None,
    ]
    near_duplicates_df = make_documents(
        spark,
        [
            generate_text(1, 5000) + " more",
            generate_text(2, 5000),
            generate_text(1, 5000),
        ],
    )
    assert values(drop_near_duplicates(near_duplicates_df), "doc_id") == [0, 1]
    assert drop_near_duplicates(make_documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_root):
    docs = (
        pq.read_table(f"{data_root}/sf0.001/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    fingerprints = [reference_fingerprint(text) for text in docs["text"]]
    expected = zip(
        docs["doc_id"],
        map("{:016x}".format, fingerprints),
        all_pairs_components(docs["doc_id"], fingerprints, 2),
    )
    assert values(queries.near_copies(spark, f"{data_root}/sf0.001")) == list(expected)
