"""Read delivered text files into a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.distributed.ordered import with_running_aggregates
from tillbook.sources.scratch import materialize

# A line ID is the delivery number followed by the line number, zero-padded to this many digits.
_LINE_DIGITS = 13
_MAX_DELIVERIES = 900_000


def read_delivery(spark: SparkSession, path: str, delivery_number: int) -> DataFrame:
    """Read the files at ``path`` as one row per line, with the ``schemas.CSV_LINES`` schema.

    Line IDs are ordered by ``delivery_number``, then file path, then position in the file. They are
    deterministic: rereading the same files with the same delivery number gives the same IDs.
    """
    if not 0 <= delivery_number <= _MAX_DELIVERIES:
        raise ValueError(f"deliveries are numbered from 0 to {_MAX_DELIVERIES}")
    # One task reads each block sequentially, so the monotonic ID gives line order within a block.
    lines_df = spark.read.text(str(path)).selectExpr(
        "_metadata.file_path",
        "_metadata.file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS nth",
        "value AS raw_line",
    )
    order_by = ["file_path", "file_block_start", "nth"]
    numbered_df = with_running_aggregates(
        materialize(lines_df, "delivery"), [], order_by, sums={"line_no": F.lit(1)}
    )
    line_id = F.col("line_no") + delivery_number * 10**_LINE_DIGITS
    return numbered_df.select(line_id.alias("line_id"), "file_name", "raw_line")
