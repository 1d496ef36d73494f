"""The received key list as a CSV file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def csv_key_load(spark: SparkSession, path: str, columns: Sequence[str] = ("vendornumber",),
                 sep: str = ",", header: bool = True) -> DataFrame:
    """Load a list file by position into string columns.

    Every value stays text exactly as received: no schema inference (``007``
    stays ``007``), no trimming, doubled quotes and quoted line breaks allowed.
    The header line is skipped whatever it says. A line with more fields than
    ``columns`` fails the read instead of loading silently. An empty quoted
    field loads as NULL; duplicates are kept.
    """
    schema = T.StructType([T.StructField(name, T.StringType(), True) for name in columns])
    return (spark.read.schema(schema)
            .option("header", header)
            .option("enforceSchema", True)
            .option("sep", sep)
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path))


def csv_key_write(df: DataFrame, path: str, order_by: str | None = None) -> None:
    """Write a list in the format ``csv_key_load`` reads: header, every value quoted.

    Used to hand a list to another run. Each partition writes its own file, so a long
    list is written in parallel; ``path`` is a folder that ``csv_key_load`` reads as one list.
    """
    out = df.orderBy(order_by) if order_by else df
    (out.write.mode("errorifexists")
        .option("header", True).option("quoteAll", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path))
