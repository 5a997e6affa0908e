"""Partition a corpus into shards, minimizing the size of the largest shard.

Documents with identical text form a group that is never split. Groups are sorted by text hash,
which also shuffles the corpus, and each shard is a contiguous range of groups. Binary search finds
the minimum capacity at which greedy packing fits within the requested number of shards.

There can be billions of groups, so the search only loads those near its split points. It assumes
that unloaded ranges can be split at any offset, which is a relaxation of the problem, and then
fetches the groups around each such split point. Once every split point is an actual group boundary,
the solution is exact.
"""

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.ordered import with_running_aggregates
from tillbook.llm.frames import (
    pack_row_struct,
    doc_id,
    checkpoint_and_free_shuffles,
    releasing_shuffles,
    text,
    unpack_row_struct,
)

# Approximate number of groups loaded by one fetch: per split point, and in total.
GROUPS_PER_PAGE = 1024
_GROUPS_PER_FETCH = 200_000


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Add ``size`` (UTF-8 text bytes plus 1), ``shard`` and ``slot`` (0-based index in the shard).

    Among the partitionings that minimize the largest shard, split points are chosen closest to an
    even split, so spare capacity does not all end up in the last shard. Null text is treated as
    empty. Duplicate rows each get a slot; rows with identical text are adjacent and ordered by id,
    nulls first. Shards are empty only when there are too few groups.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.octet_length(text()).cast("long") + 1
    rows = pack_row_struct(docs, text_hash=F.xxhash64(text()), id=doc_id(), size=size)
    metadata = checkpoint_and_free_shuffles(rows.drop("row"), "outline")
    groups = checkpoint_and_free_shuffles(
        metadata.groupBy("text_hash").agg(F.sum("size").alias("size")), "groups"
    )
    groups = with_running_aggregates(
        groups, [], ["text_hash"], sums={"stop": F.col("size")}
    )
    groups = checkpoint_and_free_shuffles(
        groups.selectExpr("stop - size AS start", "stop", "text_hash"), "groups"
    )

    boundary_hashes = _PagedGroupIndex(groups, shards).first_groups()
    sharded = with_running_aggregates(
        _with_shard_id(rows, boundary_hashes),
        ["shard"],
        ["text_hash", "id"],
        sums={"slot": F.lit(1)},
        outline=_with_shard_id(metadata, boundary_hashes),
    )
    return unpack_row_struct(
        sharded.withColumn("slot", F.col("slot") - 1), "size", "shard", "slot"
    )


def write_shards(docs: DataFrame, path: str, shards: int) -> DataFrame:
    """Assign shards, write Parquet to new ``<path>/shard=<n>`` directories, and read it back."""
    sharded = assign_shards(docs, shards)
    with releasing_shuffles(docs.sparkSession):
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


class _PagedGroupIndex:
    """An index of groups by byte offset that loads pages into driver memory on demand."""

    def __init__(self, groups: DataFrame, shards: int):
        self._groups, self._shards = groups, shards
        num_groups, self._length = groups.selectExpr(
            "count(*)", "coalesce(max(stop), 0)"
        ).first()
        groups_per_page = max(1, min(GROUPS_PER_PAGE, _GROUPS_PER_FETCH // shards))
        self._page_bytes = max(1, self._length * groups_per_page // max(num_groups, 1))
        self._known: list[tuple[int, int, int]] = []
        self._wanted_pages: set[int] = set()

    def first_groups(self) -> list[int]:
        """Return the hash of the first group in each shard, excluding the first shard."""
        while True:
            capacity = bisect_left(range(self._length), True, key=self._suffices)
            # Page misses during the search are harmless; only the final splits must be exact.
            self._wanted_pages.clear()
            splits = self._even_cuts(capacity)
            boundary_groups = [
                self._group_at(split) for split in splits if split < self._length
            ]
            if not self._wanted_pages:
                return [text_hash for _, _, text_hash in boundary_groups]
            self._fetch()

    def _suffices(self, capacity: int) -> bool:
        offset = 0
        for _ in range(self._shards):
            offset = self._edge_before(offset + capacity)
        return offset == self._length

    def _even_cuts(self, capacity: int) -> list[int]:
        """Return balanced split points within ``capacity``, each bounded above by greedy packing
        from the previous split and below by greedy packing backward from the end."""
        lower_bounds = [self._length]
        for _ in range(self._shards - 1):
            lower_bounds.append(self._edge_after(max(lower_bounds[-1] - capacity, 0)))
        splits = [0]
        for remaining_shards in range(self._shards, 1, -1):
            start = splits[-1]
            target = start + (self._length - start) // remaining_shards
            boundaries = self._edge_before(target), self._edge_after(target)
            nearest = boundaries[target - boundaries[0] > boundaries[1] - target]
            split = max(
                nearest, lower_bounds[remaining_shards - 1], self._edge_after(start + 1)
            )
            splits.append(min(split, self._edge_before(start + capacity)))
        return splits[1:]

    def _edge_before(self, offset: int) -> int:
        return self._group_at(offset)[0] if offset < self._length else self._length

    def _edge_after(self, offset: int) -> int:
        return (
            self._group_at(min(offset, self._length) - 1)[1]
            if offset and self._length
            else 0
        )

    def _group_at(self, offset: int) -> tuple[int, int, int | None]:
        """Return the group at ``offset``, or a one-byte placeholder until its page is fetched."""
        index = bisect_right(self._known, offset, key=lambda group: group[0])
        if index and offset < self._known[index - 1][1]:
            return self._known[index - 1]
        self._wanted_pages.add(offset // self._page_bytes)
        return offset, offset + 1, None

    def _fetch(self) -> None:
        pages_sql = ", ".join(f"{page}L" for page in sorted(self._wanted_pages))
        first_page = f"start div {self._page_bytes}"
        last_page = f"(stop - 1) div {self._page_bytes}"
        overlaps_page = f"exists(array({pages_sql}), page -> page BETWEEN {first_page} AND {last_page})"
        matched = self._groups.filter(
            f"if({first_page} = {last_page}, {first_page} IN ({pages_sql}), {overlaps_page})"
        )
        self._known = sorted({*self._known, *map(tuple, matched.collect())})


def _with_shard_id(rows: DataFrame, boundary_hashes: list[int]) -> DataFrame:
    """Add ``shard``: the number of sorted ``boundary_hashes`` that are at most ``text_hash``."""
    boundary_array = F.from_json(F.lit(str(boundary_hashes)), "array<long>")
    rows = rows.withColumn("shard", F.lit(0))
    for bit in reversed(range(len(boundary_hashes).bit_length())):
        reaches_boundary = F.get(
            boundary_array, F.col("shard") + 2**bit - 1
        ) <= F.col("text_hash")
        rows = rows.withColumn(
            "shard", F.col("shard") + F.when(reaches_boundary, 2**bit).otherwise(0)
        )
    return rows
