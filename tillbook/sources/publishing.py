"""Atomic multi-table publishing to an output directory.

An in-place overwrite leaves a partial ledger if the job fails. Instead, jobs write each table to a
new directory and then commit a small JSON manifest that lists the active directories:

    <root>/data/<table>/write=<id>/...    immutable Parquet or CSV files
    <root>/releases/<number>.json         manifests; the highest number is current

Each root supports one writer at a time. Nothing is deleted; see ``OutputFolder.superseded``.
"""

import json
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook.distributed.actions import run_concurrently
from tillbook.sources.csv_files import read_csv, write_csv
from tillbook.sources.files import MAX_ROWS_PER_FILE, Folder

FORMATS = ("parquet", "csv")

# The directory name Spark uses for a null or empty partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer knows is empty."""
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


class Release:
    """A consistent snapshot of an output directory's tables and their metadata (``notes``)."""

    def __init__(self, spark: SparkSession, folder: Folder, number: int):
        self.spark = spark
        self.folder = folder
        self.number = number
        manifest = (
            json.loads(folder.read_text(_release_manifest_path(number)))
            if number
            else {}
        )
        self.tables: dict[str, dict[str, Any]] = manifest.get("tables", {})
        self.notes: dict[str, Any] = manifest.get("notes", {})

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def parts(self, table: str) -> list[str]:
        """Return a table's data directories relative to the root, oldest first."""
        return self.tables[table]["parts"] if table in self else []

    def paths(self, table: str) -> list[str]:
        """Return the full paths of a table's data directories, for use by external tools."""
        return [f"{self.folder.path}/{part}" for part in self.parts(table)]

    def read(self, table: str, parts: Sequence[str] | None = None) -> DataFrame:
        """Read a table, or only the given parts, with its original schema and column order."""
        if table not in self:
            raise KeyError(f"no table {table!r} is published in {self.folder.path}")
        table_metadata = self.tables[table]
        schema = StructType.fromJson(table_metadata["schema"])
        paths = (
            self.paths(table)
            if parts is None
            else [f"{self.folder.path}/{p}" for p in parts]
        )
        if not paths:
            return create_empty_df(self.spark, schema)
        if table_metadata["format"] == "csv":
            return read_csv(self.spark, paths, schema)
        reader = self.spark.read.schema(schema)
        if not table_metadata["partition_by"]:
            return reader.parquet(*paths)
        # Spark moves the partition column to the end and reads its empty strings back as null.
        df = reader.option("basePath", f"{self.folder.path}/data/{table}").parquet(
            *paths
        )
        return df.fillna({table_metadata["partition_by"]: ""}).select(*schema.names)


class DraftRelease(Release):
    """An uncommitted release. It reads its own writes, which are invisible to other readers."""

    def replace(self, table: str, df: DataFrame, fmt: str = "parquet") -> DataFrame:
        """Overwrite a table and return a DataFrame backed by the new files."""
        if fmt not in FORMATS:
            raise ValueError(f"format must be one of {FORMATS}, not {fmt!r}")
        if fmt == "csv":
            return self.replace_csv(table, df)
        return self.append(table, df, replacing=self.parts(table))

    def replace_csv(
        self, table: str, df: DataFrame, max_rows_per_file: int = MAX_ROWS_PER_FILE
    ) -> DataFrame:
        """Overwrite a table with CSV files of at most ``max_rows_per_file`` rows each."""
        part = _new_part_path(table)
        write_csv(df, f"{self.folder.path}/{part}", max_rows_per_file)
        return self._record(table, df, [part], "csv")

    def replace_all(
        self, tables: Mapping[str, DataFrame], fmt: str = "parquet"
    ) -> dict[str, DataFrame]:
        """Overwrite multiple tables concurrently."""
        writes = [partial(self.replace, table, df, fmt) for table, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def append(
        self,
        table: str,
        df: DataFrame,
        replacing: Collection[str] = (),
        options: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Append a Parquet part to a table, superseding any parts listed in ``replacing``."""
        part = _new_part_path(table)
        df.write.options(**options or {}).parquet(f"{self.folder.path}/{part}")
        retained_parts = [p for p in self.parts(table) if p not in replacing]
        return self._record(table, df, [*retained_parts, part])

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition_col: str,
        values: Collection[str] | None = None,
    ) -> DataFrame:
        """Overwrite the partitions listed in ``values``, or all partitions if it is None.

        ``partition_col`` must be a non-null string column. A listed partition with no rows in
        ``df`` becomes empty.
        """
        if values is not None and self.tables[table]["partition_by"] != partition_col:
            raise ValueError(
                f"{table} in {self.folder.path} is not partitioned by {partition_col}"
            )
        part = _new_part_path(table)
        # Rebalance to avoid one file per task per partition. Spark still splits large partitions.
        rebalanced_df = df.hint("rebalance", partition_col)
        rebalanced_df.write.partitionBy(partition_col).parquet(
            f"{self.folder.path}/{part}"
        )
        parts = [
            f"{part}/{n}"
            for n in self.folder.children(part)
            if n.startswith(f"{partition_col}=")
        ]
        if values is not None:
            replaced_values = {value or _NULL_PARTITION for value in values}
            retained_parts = [
                p
                for p in self.parts(table)
                if unquote(p.rpartition("=")[2]) not in replaced_values
            ]
            parts = retained_parts + parts
        return self._record(table, df, parts, partition_by=partition_col)

    def withdraw(self, *tables: str) -> None:
        """Drop tables from the release if they exist."""
        for table in tables:
            self.tables.pop(table, None)

    def _record(
        self,
        table: str,
        df: DataFrame,
        parts: list[str],
        fmt: str = "parquet",
        partition_by: str | None = None,
    ) -> DataFrame:
        self.tables[table] = {
            "format": fmt,
            "partition_by": partition_by,
            "parts": parts,
            "schema": df.schema.jsonValue(),
        }
        return self.read(table)


class OutputFolder:
    """The root directory to which a job publishes its tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self._last_seen = 0

    def _newest_number(self) -> int:
        """Return the latest release number, caching it to avoid a listing on every micro-batch."""
        if not self._last_seen:
            manifest_name = self.folder.last_match("releases/*.json")
            self._last_seen = (
                int(manifest_name.removesuffix(".json")) if manifest_name else 0
            )
        while self.folder.exists(_release_manifest_path(self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen

    def current(self) -> Release:
        """Return the latest release, which is empty if nothing has been published yet."""
        return Release(self.spark, self.folder, self._newest_number())

    @contextmanager
    def publishing(
        self, notes: dict[str, Any] | None = None, *, from_scratch: bool = False
    ) -> Iterator[DraftRelease]:
        """Yield a draft of the next release and commit it with ``notes`` if the block succeeds.

        Tables and notes that are not overwritten carry over unless ``from_scratch`` is set.
        """
        draft = DraftRelease(self.spark, self.folder, self._newest_number())
        if from_scratch:
            draft.tables, draft.notes = {}, {}
        yield draft
        manifest = {"notes": draft.notes | (notes or {}), "tables": draft.tables}
        self.folder.create_text(
            _release_manifest_path(draft.number + 1), json.dumps(manifest, indent=1)
        )

    def superseded(self, keep_releases: int = 2) -> list[str]:
        """List data directories unreferenced by the last ``keep_releases`` releases, for cleanup.

        Call this only when no writer is active: an uncommitted draft also appears unreferenced.
        """
        if keep_releases < 1:
            raise ValueError("the current release is always kept")
        latest_number = self._newest_number()
        referenced_parts = set()
        for number in range(
            max(latest_number - keep_releases, 0) + 1, latest_number + 1
        ):
            release = Release(self.spark, self.folder, number)
            referenced_parts.update(
                part for table in release.tables for part in release.parts(table)
            )
        return [
            f"{self.folder.path}/{name}"
            for name in self._unused("data", referenced_parts)
        ]

    def _unused(self, parent_dir: str, referenced_parts: set[str]) -> Iterator[str]:
        for child in self.folder.children(parent_dir):
            child_path = f"{parent_dir}/{child}"
            if any(part.startswith(f"{child_path}/") for part in referenced_parts):
                yield from self._unused(child_path, referenced_parts)
            elif child_path not in referenced_parts and not child.startswith("_"):
                yield child_path


def _release_manifest_path(number: int) -> str:
    return f"releases/{number:010d}.json"


def _new_part_path(table: str) -> str:
    return f"data/{table}/write=w{uuid.uuid4().hex}"
