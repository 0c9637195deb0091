"""Writers for the library's output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from railyard.sources.tables import CSV_OPTIONS

#: Rows of a CSV file.  One task reads a whole file, because quoted fields may hold line ends.
CSV_ROWS = 500_000

WRITE_MODES = ("errorifexists", "overwrite", "append", "ignore")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` as parquet or headed CSV with an explicit mode.

    The default mode fails when the table already exists.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unsupported write mode {mode!r}")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        opts = {k: v for k, v in CSV_OPTIONS.items() if k not in ("mode", "multiLine")}
        # An empty string is written quoted so that it reads back as "" and not as null.
        writer.options(**opts).option("emptyValue", '""').option("quoteAll", "false") \
            .option("maxRecordsPerFile", CSV_ROWS).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
