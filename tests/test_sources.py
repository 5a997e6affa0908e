"""Tests for schema validation on read, CSV round trips and atomic publishing."""

import csv
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import (
    collect_multiset,
    collect_by_key,
    collect_values,
    sale,
    seller,
)
from tillbook.sources import schemas
from tillbook.sources.csv_files import read_csv, write_csv
from tillbook.sources.keyed import KeyedTable, read_published
from tillbook.sources.publishing import OutputFolder
from tillbook.sources.scratch import materialize
from tillbook.sources.tables import fingerprint, read_table

# Synthetic names, each of which breaks a misconfigured CSV dialect.
EDGE_CASE_NAMES = [
    "Dune, Ltd",
    'The "Elm"',
    '"',
    '""',
    "ends in a backslash\\",
    'a\\"b',
    "two\nlines",
    "three\r\nwindows\rlines",
    "bare\rreturn",
    "  padded ",
    " ",
    "#hash",
    "गवमस 😀",
    "x" * 5_000,
]


def test_missing_or_mistyped_column_raises_schema_mismatch(spark, tables):
    invalid_schema = StructType.fromDDL(
        "seller_id string, seller_name string, tier int"
    )
    with pytest.raises(schemas.SchemaMismatchError) as exc_info:
        read_table(
            spark, tables.store(invalid_schema, [{"seller_id": "A"}]), schemas.SELLERS
        )
    assert "category should be string but is missing" in str(exc_info.value)
    assert "tier should be string but is int" in str(exc_info.value)


def test_partitioned_table_is_read_in_schema_column_order(spark, tables, out):
    ledger = tables.ledger(sale("T1"), sale("T2", day="2024-11-01"))
    ledger.withColumn("extra", F.lit(1)).write.partitionBy("month").parquet(out)
    stored = read_table(spark, out, schemas.LEDGER)
    assert stored.columns == schemas.LEDGER.names
    assert collect_multiset(stored) == collect_multiset(ledger)


def test_edge_case_names_round_trip_with_spark_and_python_csv_readers(
    spark, tables, out
):
    names = {f"#{n}": name for n, name in enumerate(EDGE_CASE_NAMES)}
    seller_rows = [
        seller(i, seller_name=n, onboarding_date="2024-02-29") for i, n in names.items()
    ]
    sellers = tables.sellers(*seller_rows)
    write_csv(sellers.repartition(3), out)
    assert collect_multiset(read_csv(spark, out, schemas.SELLERS)) == collect_multiset(
        sellers
    )

    records = []
    for path in Path(out).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    assert {record["seller_id"]: record["seller_name"] for record in records} == names
    assert {record["onboarding_date"] for record in records} == {"2024-02-29"}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_unquoted_seller_csv(spark, tmp_path, line_end):
    lines = [
        ",".join(schemas.SELLERS.names),
        "S1,Alder 1,Home & Kitchen,Gold,East,2022-03-09",
        "",
    ]
    (tmp_path / "s.csv").write_bytes(line_end.join(lines).encode())
    loaded = read_csv(spark, str(tmp_path / "s.csv"), schemas.SELLERS)
    assert collect_values(loaded) == [
        ("S1", "Alder 1", "Home & Kitchen", "Gold", "East", "2022-03-09")
    ]


def test_csv_with_swapped_columns_is_rejected(spark, tmp_path):
    (tmp_path / "s.csv").write_text(
        "seller_id,seller_name,tier,category,region,onboarding_date\n"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path / "s.csv"), schemas.SELLERS).collect()


def test_failed_publish_leaves_current_release_unchanged(spark, out):
    folder = OutputFolder(spark, out)
    with folder.publishing({"run": 1}) as draft:
        draft.replace_all({"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(InterruptedError), folder.publishing({"run": 2}) as draft:
        assert draft.replace("a", spark.range(9)).count() == 9
        raise InterruptedError
    release = folder.current()
    assert release.notes == {"run": 1}
    assert (release.read("a").count(), release.read("b").count()) == (1, 2)


def test_second_concurrent_commit_is_rejected(spark, out):
    folder = OutputFolder(spark, out)
    with pytest.raises(FileExistsError), folder.publishing({"writer": "slow"}):
        with folder.publishing({"writer": "quick"}):
            pass
    assert folder.current().notes == {"writer": "quick"}


def test_only_specified_partitions_are_overwritten(spark, tables, out):
    months = ["2024-01", "2024-02", "2024/03 [a=b]%", "007", ""]
    ledger = tables.ledger(
        *(sale(f"T{n}", month=month) for n, month in enumerate(months))
    )
    folder = OutputFolder(spark, out)
    with folder.publishing() as draft:
        assert collect_multiset(
            draft.replace_partitions("ledger", ledger, "month")
        ) == collect_multiset(ledger)
    with folder.publishing() as draft:
        replacement = tables.ledger(sale("T9", month="2024-02"))
        merged = draft.replace_partitions("ledger", replacement, "month", months[1:3])
    expected = {"T0": "2024-01", "T9": "2024-02", "T3": "007", "T4": ""}
    assert collect_by_key(merged, "transaction_id", "month") == expected
    assert folder.superseded(keep_releases=2) == []
    assert len(folder.superseded(keep_releases=1)) == 2
    assert not set(folder.superseded(keep_releases=1)) & set(
        folder.current().paths("ledger")
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_small_upserts_do_not_rewrite_large_keyed_table(
    spark, as_if_large, out, broadcast_limit
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    table = KeyedTable(
        "t", keys=("key",), version=("version",), live="value IS NOT NULL"
    )
    folder = OutputFolder(spark, out)

    def upsert(keys: range, version: int, value_expr: str):
        df = spark.range(keys.start, keys.stop, numPartitions=1)
        with folder.publishing() as draft:
            columns = (
                "nullif(id, 0) AS key",
                f"{version} AS version",
                f"{value_expr} AS value",
            )
            table.merge(draft, df.selectExpr(*columns))
        return folder.current().parts("t")

    (base_part,) = upsert(range(5_000), 2, "md5(string(id))")
    upsert(range(0, 2), 3, "'newer'")
    upsert(range(1, 4), 1, "'older'")
    assert upsert(range(3, 4), 4, "string(NULL)")[0] == base_part
    current = read_published(folder.current(), "t")
    assert current.count() == 4_999
    first_keys = current.filter("key < 5 OR key IS NULL")
    assert collect_by_key(first_keys, "key", "version") == {None: 3, 1: 3, 2: 2, 4: 2}

    upsert(range(5_000, 8_000), 1, "md5(string(id))")
    assert len(upsert(range(3, 4), 3, "'too late'")) == 1
    assert table.read(folder.current()).count() == 7_999


def test_fingerprint_changes_when_files_change(spark, tables):
    location = tables.store(schemas.SELLERS, [seller("A")])
    before = fingerprint(spark, location)
    assert fingerprint(spark, location) == before
    tables.store(schemas.SELLERS, [seller("B")], into=location)
    assert fingerprint(spark, location) != before


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(5), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in path for path in files)
