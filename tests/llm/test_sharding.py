import random
from bisect import bisect_left, insort
from collections import Counter
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from quotelake.llm import queries
from quotelake.llm.balanced_tree import BalancedTree
from quotelake.llm.sharding import (
    best_fit_decreasing,
    find_shard_capacity,
    assign_groups_to_shards,
    shard_documents,
    write_shards,
)
from tests.llm.corpora import (
    make_documents,
    sort_rows,
    make_edge_case_documents,
    make_edge_case_rows,
)
from tests.support import make_df, values


def reference_shard_assignment(sizes, capacity):
    """Yield the best-fit shard for each size. ``sizes`` must be in descending order."""
    remaining_capacity = []
    for size in sizes:
        _, shard = min(
            (
                (free, shard)
                for shard, free in enumerate(remaining_capacity)
                if free >= size
            ),
            default=(0, len(remaining_capacity)),
        )
        remaining_capacity += [capacity] * (shard == len(remaining_capacity))
        remaining_capacity[shard] -= size
        yield shard


def assert_contiguous_slots(sharded_df):
    counts = Counter(values(sharded_df, "shard"))
    assert values(sharded_df, "shard", "slot") == [
        (shard, slot) for shard in counts for slot in range(counts[shard])
    ]


def test_tree_matches_sorted_list_and_stays_balanced():
    rng = random.Random(7)
    tree = BalancedTree()
    keys = []
    for key in [*range(1000), *rng.sample(range(1000, 4000), 3000)]:
        tree.add(key)
        insort(keys, key)
        if rng.random() < 0.4:
            index = bisect_left(keys, lower_bound := rng.randrange(4000))
            assert tree.pop_at_least(lower_bound) == (
                keys.pop(index) if index < len(keys) else None
            )
        assert tree.height <= 1.45 * len(keys).bit_length()


@pytest.mark.parametrize("seed", range(5))
def test_histogram_bin_packing_matches_per_item_packing(seed):
    sizes = sorted(
        random.Random(seed).choices([*range(1, 40), 60, 100, 130], k=400), reverse=True
    )
    placements = best_fit_decreasing(Counter(sizes).items(), 100)
    shards = [
        placement.shard
        for placement in placements
        for _ in range(placement.first, placement.last + 1)
    ]
    assert shards == list(reference_shard_assignment(sizes, 100))


def test_shard_capacity_is_minimal_and_ignores_oversized_groups():
    assert find_shard_capacity([(1000, 1), (5, 12)], 4) == 20
    assert find_shard_capacity([(7, 5)], 2) == 21
    assert find_shard_capacity([(7, 2)], 5) == find_shard_capacity([], 5) == 1


def test_distributed_assignment_matches_local_reference(spark):
    rng = random.Random(8)
    rows = [
        (doc_id, rng.randrange(1500) * (doc_id % 3 > 0), rng.choice([3, 3, 3, 8]))
        for doc_id in range(1800)
    ]
    group_sizes = Counter()
    for _, group, size in rows:
        group_sizes[group] += size
    groups = sorted(group_sizes, key=lambda group: (-group_sizes[group], group))
    shard_by_group = dict(
        zip(groups, reference_shard_assignment(map(group_sizes.get, groups), 700))
    )
    items_df = make_df(spark, "doc_id bigint, group int, size int", rows)
    assert values(assign_groups_to_shards(items_df, capacity=700)) == sorted(
        shard_by_group.items()
    )


def test_assigns_all_edge_case_rows_and_colocates_duplicates(spark):
    sharded_df = shard_documents(make_edge_case_documents(spark), shards=4)
    texts = [(row[0], (row[1] or "").encode()) for row in make_edge_case_rows()]
    assert values(sharded_df, "doc_id", "size", "text_crc32") == sort_rows(
        (doc_id, len(text) + 16, crc32(text)) for doc_id, text in texts
    )
    assert len(set(values(sharded_df, "text_crc32", "shard"))) == len(
        {text for _, text in texts}
    )
    assert set(values(sharded_df, "shard")) == {0, 1, 2, 3}
    assert_contiguous_slots(sharded_df)


def test_writes_shard_rows_in_slot_order(spark, tmp_path):
    write_shards(
        make_edge_case_documents(spark), str(tmp_path / "shards"), capacity=3000
    )
    tables = [
        (file.parent.name, pq.ParquetFile(file).read())
        for file in sorted(tmp_path.rglob("*.parquet"))
    ]
    written_rows = [
        (partition_dir, doc_id)
        for partition_dir, table in tables
        for doc_id in table["doc_id"].to_pylist()
    ]
    assignments = values(
        shard_documents(make_edge_case_documents(spark), capacity=3000),
        "shard",
        "slot",
        "doc_id",
    )
    assert written_rows == [
        (f"shard={shard}", doc_id) for shard, _, doc_id in assignments
    ]
    assert tables[0][1]["group"].to_pylist() == ["theirs"]


def test_handles_nulls_and_empty_input_and_rejects_conflicting_options(spark):
    items_df = make_df(
        spark,
        "doc_id bigint, group string, size int",
        [(1, None, None), (2, None, 4), (3, "a", 0)],
    )
    assert values(assign_groups_to_shards(items_df, capacity=5)) == [
        ("a", 1),
        (None, 0),
    ]
    assert shard_documents(make_documents(spark, []), shards=3).isEmpty()
    with pytest.raises(ValueError):
        assign_groups_to_shards(items_df, capacity=5, shards=2)


def test_query_produces_forty_balanced_shards(spark, data_root):
    sharded_df = queries.document_shards(spark, f"{data_root}/sf0.01")
    shard_sizes = dict(sharded_df.groupBy("shard").sum("size").collect())
    assert sorted(shard_sizes) == list(range(40)) and max(
        shard_sizes.values()
    ) < 1.02 * min(shard_sizes.values())
    assert_contiguous_slots(sharded_df)
