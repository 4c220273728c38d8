"""Writers for report outputs.

Reports are written in parallel by default. ``single_file=True`` funnels the
rows through one task to produce one part file, which suits per-city reports
but not a per-listing export at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_delimited(df: DataFrame, path: str, sep: str = ",", single_file: bool = False,
                    mode: str = "overwrite") -> None:
    """Delimited text with a header line, replacing earlier output by default."""
    out = df.coalesce(1) if single_file else df
    # Whitespace is data (a description may be a single space), so it is not trimmed.
    (out.write.mode(mode).option("header", "true").option("sep", sep)
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Comma-separated text with a header, replacing earlier output."""
    write_delimited(df, path, ",", single_file)


def write_tsv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Tab-separated text with a header, replacing earlier output."""
    write_delimited(df, path, "\t", single_file)


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Parquet table, replacing earlier output by default."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def pairs_lines(df: DataFrame, key: str, items: str) -> DataFrame:
    """One ``value`` line per row: ``(key,item,item,...)``, a null key written ``null``."""
    return df.select(F.format_string("(%s,%s)", F.coalesce(F.col(key), F.lit("null")),
                                     F.array_join(F.col(items), ",")).alias("value"))


def write_pairs_text(df: DataFrame, path: str, key: str, items: str) -> None:
    """Write ``pairs_lines`` as text; refuses to overwrite an existing folder."""
    pairs_lines(df, key, items).write.mode("errorifexists").text(path)
