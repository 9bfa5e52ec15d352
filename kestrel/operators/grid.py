"""Neighbourhood counts on square wrapping boards.

The neighbours of (r, c) on a board of side n are the eight cells
((r + dr) mod n, (c + dc) mod n), dr and dc in {-1, 0, 1}, not both 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns of a board that one word holds; its two other bits hold the columns beside them.
WORD_COLUMNS = 62


def shifted(name: str, bits: Column, by: Column) -> Column:
    return F.call_function(name, bits, by.cast("int"))


def row_words(cells: DataFrame) -> DataFrame:
    """``(board_id, n, r, part, bits)``: the occupied cells of each row as words.

    Bit ``i + 1`` of a part is its column ``i``. Bit 0 and the bit after the last column are the columns next
    to the part, round the edge of the board, so a cell at the border of a part goes to two parts.
    """
    part, n = F.expr(f"c div {WORD_COLUMNS}"), F.col("n")
    last = F.expr(f"(n - 1) div {WORD_COLUMNS}")
    place = F.col("c") - part * WORD_COLUMNS
    before = F.when(part == 0, last).otherwise(part - 1)
    after = F.when(part == last, F.lit(0)).otherwise(part + 1)
    set_bits = F.array(
        F.struct(part.alias("part"), (place + 1).alias("bit")),
        F.struct(before.alias("part"), F.when(place == 0, part_width(n, before) + 1).alias("bit")),
        F.struct(after.cast("long").alias("part"), F.when(place == part_width(n, part) - 1, F.lit(0)).cast("long").alias("bit")),
    )
    placed = cells.select("board_id", "n", "r", F.inline(set_bits)).where(F.col("bit").isNotNull())
    return placed.groupBy("board_id", "n", "r", "part").agg(F.bit_or(shifted("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("bits"))


def part_width(n: Column, part: Column) -> Column:
    """Columns in a part of a board of side ``n``."""
    return F.least(F.lit(WORD_COLUMNS).cast("long"), n - part * WORD_COLUMNS)


def grid_neighbor_count(cells: DataFrame) -> DataFrame:
    """``(board_id, r, c, occupied, neighbors)`` for cells occupied or next to one.

    ``cells`` holds distinct valid ``(board_id, r, c, n)``. They are packed into words of one row's columns. Each word goes
    to its own row and the two beside it, where the counts are read off three words. So tasks group words, not
    nine rows for each cell. The key includes the row and the part, so a large board spreads over all tasks.
    """
    offsets = F.array(*[F.lit(d) for d in (-1, 0, 1)])
    sent = row_words(cells).select("board_id", "n", "r", "part", "bits", F.explode(offsets).alias("d"))
    met = sent.groupBy("board_id", "n", F.pmod(F.col("r") + F.col("d"), F.col("n")).alias("r"), "part").agg(
        *[F.coalesce(F.bit_or(F.when(F.col("d") == d, F.col("bits"))), F.lit(0)).alias(name) for d, name in ((-1, "below"), (0, "own"), (1, "above"))]
    )
    columns = F.sequence(F.lit(0).cast("long"), part_width(F.col("n"), F.col("part")) - 1)
    spread = met.select("board_id", "r", "part", "below", "own", "above", F.explode(columns).alias("i"))
    near = [F.bit_count(shifted("shiftright", F.col(row), F.col("i")).bitwiseAND(7)) for row in ("below", "own", "above")]
    occupied = shifted("shiftright", F.col("own"), F.col("i") + 1).bitwiseAND(1)
    return spread.select(
        "board_id",
        F.col("r").cast(cells.schema["r"].dataType).alias("r"),
        (F.col("part") * WORD_COLUMNS + F.col("i")).cast(cells.schema["c"].dataType).alias("c"),
        (occupied == 1).alias("occupied"),
        (near[0] + near[1] + near[2] - occupied).cast("int").alias("neighbors"),
    ).where(F.col("occupied") | (F.col("neighbors") > 0))


def neighbor_histogram(counts: DataFrame, boards: DataFrame) -> DataFrame:
    """``(board_id, k, occupied_cells, empty_cells)`` for every board and k in 0..8.

    Empty cells with no occupied neighbour never appear in ``counts``; they
    are the rest of the board's n * n cells.
    """
    per_k = counts.groupBy("board_id", F.col("neighbors").alias("k")).agg(
        F.count_if("occupied").alias("occ"), F.count_if(~F.col("occupied")).alias("emp")
    )
    totals = per_k.groupBy("board_id").agg(F.sum(F.col("occ") + F.col("emp")).alias("listed"))
    grid = boards.select("board_id", "n", F.explode(F.sequence(F.lit(0), F.lit(8))).alias("k"))
    joined = grid.join(per_k, ["board_id", "k"], "left").join(totals, "board_id", "left")
    unlisted = F.col("n").cast("long") * F.col("n") - F.coalesce("listed", F.lit(0))
    empty = F.coalesce("emp", F.lit(0)) + F.when(F.col("k") == 0, unlisted).otherwise(F.lit(0))
    return joined.select(
        "board_id",
        F.col("k").cast("int").alias("k"),
        F.coalesce("occ", F.lit(0)).cast("long").alias("occupied_cells"),
        empty.cast("long").alias("empty_cells"),
    )


def board_density(checked: DataFrame, boards: DataFrame) -> DataFrame:
    """``(board_id, n, occupied, invalid, density)`` for every board.

    ``checked`` holds distinct cell rows with ``reason``; invalid counts the
    distinct rows outside the board.
    """
    per_board = checked.groupBy("board_id").agg(
        F.count_if(F.col("reason").isNull()).alias("occupied"),
        F.count_if(F.col("reason").isNotNull()).alias("invalid"),
    )
    return boards.select("board_id", "n").join(per_board, "board_id", "left").select(
        "board_id",
        "n",
        F.coalesce("occupied", F.lit(0)).alias("occupied"),
        F.coalesce("invalid", F.lit(0)).alias("invalid"),
        (F.coalesce("occupied", F.lit(0)) / (F.col("n").cast("double") * F.col("n"))).alias("density"),
    )
