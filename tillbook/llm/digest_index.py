"""Incremental exact deduplication against all previous deliveries.

    <path>/index.json    the number of buckets
    <path>/entries/      one Parquet row per distinct text, bucketed and sorted by its SHA-256

Each delivery is reduced to its distinct digests, and only those are shuffled to match the index's
buckets. A sort-merge anti-join finds the new digests, which are appended. The index itself is never
shuffled or rewritten, and supports only one writer at a time.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.distributed.joins import lookup_join
from tillbook.llm.frames import (
    doc_id,
    checkpoint_and_free_shuffles,
    select_one_row_per_key,
    text,
)
from tillbook.sources.files import Folder


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of a document's unnormalized text."""
    return F.unhex(F.sha2(text(), 256))


class DigestIndex:
    """A digest index stored in a folder, created on first use and persisted across sessions."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        """``buckets`` applies only to a new index and defaults to the shuffle partition count."""
        self._spark = spark
        self._folder = Folder(spark, path)
        if not self._folder.exists("index.json"):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            self._folder.create_text("index.json", json.dumps({"buckets": buckets}))
        self.buckets: int = json.loads(self._folder.read_text("index.json"))["buckets"]

    def entries(self) -> DataFrame:
        """Return each indexed ``digest`` with its retained document's ``keep_id`` and ``delivery``."""
        with self._table() as table_name:
            return self._spark.table(table_name)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not in the index."""
        index_df = self.entries().hint("merge")
        return df.repartition(self.buckets, "digest").join(
            index_df, "digest", "left_anti"
        )

    def ingest(self, docs: DataFrame, delivery: str) -> DataFrame:
        """Add a delivery's new texts to the index and flag whether each row is kept.

        The result has ``doc_id``, ``keep_id`` (the document retained for this text),
        ``group_size`` (the number of rows with this text in the delivery), ``kept`` and ``digest``.

        For each text, the row with the largest id in the earliest delivery is kept. Null ids sort
        lowest, null text equals empty text, and only one of any identical rows is kept. Other
        columns are ignored. Ingestion is idempotent: rerunning a delivery under the same name, even
        after a partial failure, returns the same result and adds no duplicate entries.
        """
        row_id = F.monotonically_increasing_id().alias("row")
        digests_df = docs.select(doc_id(), text_digest().alias("digest"), row_id)
        digests_df = checkpoint_and_free_shuffles(digests_df, "digests")
        groups_df = digests_df.groupBy("digest").agg(
            F.max(F.struct("doc_id", "row")).alias("best"),
            F.count("*").alias("group_size"),
        )
        groups_df = checkpoint_and_free_shuffles(groups_df, "digests")
        self._append(
            self.unseen(groups_df).select("digest", "best.doc_id", F.lit(delivery))
        )

        resolved_df = checkpoint_and_free_shuffles(
            groups_df.join(self.entries().hint("merge"), "digest"), "digests"
        )
        is_kept = (F.col("delivery") == delivery) & F.expr(
            "doc_id <=> keep_id AND row = best.row"
        )
        return lookup_join(digests_df, resolved_df, "digest", spread_by="row").select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
        )

    def deduplicate(self, docs: DataFrame, delivery: str) -> DataFrame:
        """Ingest a delivery and return the kept rows with all their columns."""
        kept_keys_df = (
            self.ingest(docs, delivery)
            .filter("kept")
            .select(_row_identity_key(F.col("digest")))
        )
        return select_one_row_per_key(
            docs, _row_identity_key(text_digest()), kept_keys_df
        )

    def compact_into(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Copy the index to a new folder with one file per bucket, optionally rebucketing it."""
        compacted = DigestIndex(self._spark, path, buckets or self.buckets)
        compacted._append(compacted.unseen(self.entries()))
        return compacted

    def _append(self, entries_df: DataFrame) -> None:
        with self._table() as table_name:
            entries_df.write.insertInto(table_name)

    @contextmanager
    def _table(self) -> Iterator[str]:
        """Temporarily register the files as a table, since Spark keeps bucketing in the catalog."""
        table_name = f"tillbook_digests_{uuid.uuid4().hex}"
        location = (
            self._folder.subfolder("entries").replace("\\", "\\\\").replace("'", "\\'")
        )
        self._spark.sql(
            f"CREATE TABLE {table_name} (digest binary, keep_id long, delivery string) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def _row_identity_key(digest: Column) -> Column:
    """Build a null-safe composite key from the text digest and the document id."""
    return F.concat(
        digest, F.coalesce(doc_id().cast("string"), F.lit("")).cast("binary")
    )
