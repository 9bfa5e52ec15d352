"""Grid jobs over the ``life_cells`` and ``life_boards`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import grid
from kestrel.session import output_path, read_table
from kestrel.sources import life


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "life_cells"), read_table(spark, tables_dir, "life_boards")


def cells_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid cells to a table; unknown boards and outside cells to a quarantine."""
    cells, boards = _inputs(spark, tables_dir)
    checked = life.check_cells(cells, boards).persist()
    path = output_path(spark, tables_dir, "cells_clean")
    checked.where(F.col("reason").isNull()).select("board_id", "r", "c").write.mode("overwrite").parquet(path)
    checked.where(F.col("reason").isNotNull()).select("board_id", "r", "c", "reason").write.mode(
        "overwrite"
    ).parquet(output_path(spark, tables_dir, "cells_quarantine"))
    checked.unpersist()
    return spark.read.parquet(path)


def grid_neighbor_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied-neighbour count of every cell occupied or next to one."""
    cells, boards = _inputs(spark, tables_dir)
    return grid.grid_neighbor_count(life.clean_cells(cells, boards))


def neighbor_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied and empty cells per neighbour count, per board."""
    cells, boards = _inputs(spark, tables_dir)
    counts = grid.grid_neighbor_count(life.clean_cells(cells, boards))
    return grid.neighbor_histogram(counts, boards)


def board_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied cells, invalid rows and density per board."""
    cells, boards = _inputs(spark, tables_dir)
    return grid.board_density(life.check_cells(cells, boards), boards)
