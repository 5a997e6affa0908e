"""Helpers for building small synthetic test corpora."""

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq

# Names that the operators use for their intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "row key size Score shard block digest label draw ids a.b".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\r\n\x0b\x0c",
    "one",
    "it's  they're\n\n we'LL ''s 'd've x'",
    " leading and trailing  ",
    "naïve İstanbul  ５６ 漢字 🙂🙂 é\u0085end",
    "<|endoftext|> \x00\x1c 12,345.6",
    "z" * 5000,
]


def documents(spark, rows, *columns: str, partitions: int = 3):
    """Build a DataFrame of ``(doc_id, text, *columns)`` rows.

    Adds a column for each of ``CONFLICTING_COLUMN_NAMES`` to expose name collisions.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), *((c, pa.string()) for c in ("text", *columns))]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return spark.createDataFrame(table).repartition(partitions)


def words(
    rng: random.Random, count: int, alphabet: str = string.ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    return " ".join(words(rng, num_words, alphabet))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` of its words replaced by random ones."""
    tokens = text.split()
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = random_text(rng, 1)
    return " ".join(tokens)


def collect_tuples(df, *columns: str) -> list[tuple]:
    return [tuple(row) for row in df.select(*columns).collect()]


def by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table[column].to_pylist()))
