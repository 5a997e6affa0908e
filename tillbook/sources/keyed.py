"""Key-based upserts into published tables."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import fits_broadcast
from tillbook.distributed.latest import get_latest_by_key
from tillbook.sources.publishing import DraftRelease, Release

# Rewriting a table of this size takes about as long as appending a file to it.
SMALL_TABLE_BYTES = 2**18

_COMPACTION_THRESHOLD = 0.25
_MAX_PARTS = 16

# Row limit per Parquet page (the unit of data skipping), and the key limit for point lookups.
_PAGE_ROWS = 2_000
_MAX_IN_LIST_KEYS = 200
_FILE_OPTIONS = {"parquet.page.row.count.limit": _PAGE_ROWS, "compression": "zstd"}


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the highest-version row for each key.

    Merges are therefore idempotent and order-independent. Changes to a large table are stored as
    delta parts and compacted once they reach a quarter of the base size, so merge cost scales with
    the changes rather than the table. Rows are sorted by the first key column, so key lookups can
    skip unrelated Parquet pages.

    Rows that fail the SQL predicate ``live`` are tombstones. They are hidden from readers but
    retained so that a late-arriving older version cannot restore a deleted key.
    """

    name: str
    keys: Sequence[str]
    version: Sequence[str]
    live: str = "true"

    def merge(
        self, draft: DraftRelease, changes_df: DataFrame, *, few_per_key: bool = False
    ) -> None:
        """Upsert ``changes_df``, inserting new keys and replacing rows that have a lower version.

        Set ``few_per_key`` when each key has few versions. The changes then need no deduplication
        before sorting, so a single range shuffle both orders the keys and co-locates their rows.
        """
        parts_to_compact = self._parts_to_rewrite(draft)
        if parts_to_compact:
            changes_df = changes_df.unionByName(draft.read(self.name, parts_to_compact))
        if few_per_key:
            latest_df = self._latest(changes_df.repartitionByRange(*self.keys))
            latest_df = latest_df.sortWithinPartitions(self.keys[0])
        else:
            latest_df = self._latest(changes_df).orderBy(self.keys[0])
        draft.append(self.name, latest_df, parts_to_compact, _FILE_OPTIONS)
        draft.tables[self.name]["keyed"] = asdict(self)

    def read(self, release: Release) -> DataFrame:
        """Return the latest row for each key, excluding tombstones."""
        return self._newest_rows(release).filter(self.live)

    def read_keys(self, release: Release, lookup_df: DataFrame) -> DataFrame:
        """Return current rows whose first key is in ``lookup_df``, which is read multiple times."""
        # Struct equality is null-safe and, unlike <=>, needs no second shuffle of the keys.
        join_key = F.struct(self.keys[0])
        lookup_keys_df = lookup_df.select(join_key.alias("_wanted")).distinct()
        versions_df = self.versions_near(release, lookup_df)
        versions_df = versions_df.join(
            lookup_keys_df, join_key == F.col("_wanted"), "left_semi"
        )
        has_deltas = len(release.parts(self.name)) > 1
        return (self._latest(versions_df) if has_deltas else versions_df).filter(
            self.live
        )

    def versions_near(self, release: Release, lookup_df: DataFrame) -> DataFrame:
        """Return a superset of all versions of the first keys in ``lookup_df``, with no shuffle."""
        return release.read(self.name).filter(
            _build_pushdown_filter(self.keys[0], lookup_df)
        )

    def _newest_rows(self, release: Release) -> DataFrame:
        stored_df = release.read(self.name)
        base_part, *delta_parts = release.parts(self.name)
        if not delta_parts:
            return stored_df
        changed_keys_df = self._keys_of(release.read(self.name, delta_parts))
        if not fits_broadcast(changed_keys_df):
            return self._latest(stored_df)
        unchanged_df = self._match(
            release.read(self.name, [base_part]), changed_keys_df, "left_anti"
        )
        return unchanged_df.unionByName(
            self._latest(self._match(stored_df, changed_keys_df, "left_semi"))
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        return get_latest_by_key(rows, self.keys, self.version)

    def _keys_of(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*(f"{key} AS _{key}" for key in self.keys)).distinct()

    def _match(self, rows: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return rows.join(keys, [F.expr(f"{key} <=> _{key}") for key in self.keys], how)

    def _parts_to_rewrite(self, draft: DraftRelease) -> list[str]:
        parts = draft.parts(self.name)
        if not parts:
            return []
        base_size, *delta_sizes = (draft.folder.size(part) for part in parts)
        if (
            base_size <= SMALL_TABLE_BYTES
            or sum(delta_sizes) >= base_size * _COMPACTION_THRESHOLD
        ):
            return parts
        return parts[1:] if len(parts) >= _MAX_PARTS else []


def _build_pushdown_filter(key: str, lookup_df: DataFrame) -> Column:
    """Build a pushdown filter on the ``key`` values in ``lookup_df``, or their range if many."""
    column = F.col(key)
    key_count, min_key, max_key = lookup_df.agg(
        F.approx_count_distinct(key), F.min(key), F.max(key)
    ).first()
    if key_count > _MAX_IN_LIST_KEYS:
        return column.isNull() | column.between(min_key, max_key)
    # Use a balanced OR tree: long IN lists push down only as min/max, and deep chains fail in Spark.
    key_rows = lookup_df.select(key).distinct().dropna().collect()
    predicates = [column.isNull(), *(column == value for (value,) in key_rows)]
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0]


def read_published(release: Release, table: str) -> DataFrame:
    """Read the current rows of a published table, whether or not it is keyed."""
    keyed_config = release.tables.get(table, {}).get("keyed")
    return (
        KeyedTable(**keyed_config).read(release)
        if keyed_config
        else release.read(table)
    )
