"""Occupied-cell lists ``(board_id, r, c)`` checked against boards ``(board_id, n)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_cells(cells: DataFrame, boards: DataFrame) -> DataFrame:
    """Distinct cell rows with the board side ``n`` and ``reason`` (null when valid)."""
    sides = boards.select("board_id", "n")
    rows = cells.select("board_id", "r", "c").distinct().join(sides, "board_id", "left")
    inside = (F.col("r") >= 0) & (F.col("r") < F.col("n")) & (F.col("c") >= 0) & (F.col("c") < F.col("n"))
    reason = F.when(F.col("n").isNull(), F.lit("unknown board")).when(~inside, F.lit("outside the board"))
    return rows.withColumn("reason", reason)


def clean_cells(cells: DataFrame, boards: DataFrame) -> DataFrame:
    """``(board_id, r, c, n)``: distinct valid cells."""
    return check_cells(cells, boards).where(F.col("reason").isNull()).drop("reason")
