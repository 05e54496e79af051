"""Range partitioning with boundaries (splitters) exposed to the query.

Spark's own range partitioner hides its boundaries, so a window over its partitions would shuffle the
rows a second time. Here the partition id is an ordinary column and is stable across task retries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Splitters:
    """Sorted, fixed-width binary partition boundaries. Partition ``n`` > 0 starts at ``keys[n - 1]``."""

    keys: tuple[bytes, ...]

    @classmethod
    def sample(cls, df: DataFrame, key: Column, num_partitions: int) -> Splitters:
        """Estimate boundaries for up to ``num_partitions`` balanced partitions, collecting about 32 keys for each."""
        if num_partitions < 1:
            raise ValueError("there must be at least one slice")
        fraction = min(1.0, _SAMPLES_PER_SLICE * num_partitions / max(df.count(), 1))
        sample = (
            df.sample(fraction, seed=0).select(key.alias("key")).toArrow()["key"].sort()
        )
        indices = {len(sample) * i // num_partitions for i in range(num_partitions)} - {
            0
        }
        return cls(tuple(sorted({sample[index].as_py() for index in indices})))

    @property
    def slices(self) -> int:
        return len(self.keys) + 1

    def start_of(self, partition_id: Column) -> Column:
        """Return a partition's lower bound, or empty bytes for the first partition and ids past the last."""
        width = len(self.keys[0]) if self.keys else 0
        lower_bound = F.substring(
            F.lit(b"".join(self.keys)), (partition_id - 1) * width + 1, width
        )
        return F.when(partition_id > 0, lower_bound).otherwise(F.lit(b""))

    def slice_of(self, key: Column) -> Column:
        """Return the partition id for a key, using binary search."""

        def search_step(acc: Column, stride: Column) -> Column:
            candidate = acc + stride
            return F.when(
                (candidate < self.slices) & (self.start_of(candidate) <= key), candidate
            ).otherwise(acc)

        strides = [1 << bit for bit in reversed(range(self.slices.bit_length()))]
        return F.aggregate(F.lit(strides), F.lit(0), search_step)
