"""Writing reports and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

REPORT_TAIL = ["score", "pred", "status", "rules", "status_final"]


def write_report(df: DataFrame, path: str, signals: list[str]) -> None:
    """Diagnosis report as CSV, replacing an earlier one: the present signals
    in the given order, ``label`` when present, then the verdict columns."""
    cols = [s for s in signals if s in df.columns]
    if "label" in df.columns:
        cols.append("label")
    cols += [c for c in REPORT_TAIL if c in df.columns]
    order = [c for c in ("file_name", "line_no") if c in df.columns]
    out = df.select(*order, *cols)
    if order:
        out = out.sortWithinPartitions(*order)
    out.write.mode("overwrite").option("header", True).csv(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Parquet table, replaced on rerun (never appended twice)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
