"""Merkle manifest of a table: one hash that vouches for all rows, and a short proof for each row.

The rows of each group are leaves in key order. Each run of three nodes is hashed into its parent until one node is
left, the group's root; the groups' roots form a tree of the same kind over the whole table. A node's place written in
base three is its path: the last digit is its slot in its run, the digits before it name the run. Conditional
aggregates spread a run's nodes into one column for each slot. All columns joined give the parent; without the own slot they are
the siblings that a proof needs.

A block of ``FANOUT ** LEVELS`` leaves shares one task and one sort for all its levels, and only
its top node goes on to the next layer. So a group that holds most of the table is spread like any other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.common import staged

#: Nodes that are hashed together.
FANOUT = 3

#: Levels of the tree that one task climbs, and the leaves below its top.
LEVELS = 6
BLOCK = FANOUT**LEVELS


def record_hash(*columns: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes before it, so that no two rows read the same; ``-`` is null."""
    values = [c.cast("string") for c in columns]
    marked = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*marked), 256)


def placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``_place``, from 0 within each ``_group``, and ``_size``, the group's number of rows.

    Rows are sorted in ranges, so a large group spans many tasks. Only the counts of each range and group, one row
    each, meet in a window.
    """
    ranges = nodes.repartitionByRange("_group", *order).sortWithinPartitions("_group", *order)
    rows = staged(ranges.withColumns({"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "leaves")
    group = Window.partitionBy("_group")
    before = F.sum("_n").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    counts = rows.groupBy("_group", "_range").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    counts = counts.select(
        F.col("_group").alias("_of"), F.col("_range").alias("_in"),
        (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(group).alias("_size"),
    )
    numbered = rows.join(counts, F.col("_group").eqNullSafe(F.col("_of")) & (F.col("_range") == F.col("_in")))
    return numbered.withColumn("_place", F.col("_row") + F.col("_shift")).drop("_of", "_in", "_shift", "_range", "_row")


def climbed(nodes: DataFrame) -> DataFrame:
    """Add ``_top``, the node that ends each block, and ``_steps``, the siblings before and after on the way there."""
    digits = {f"_d{k}": F.floor(F.col("_place") / FANOUT**k) % FANOUT for k in range(LEVELS)}
    rows = nodes.withColumns({"_block": F.floor(F.col("_place") / BLOCK), "_top": F.col("_hash"), **digits})
    rows = rows.repartition("_group", "_block")
    for k in range(LEVELS):
        run = Window.partitionBy("_group", "_block", *[f"_d{i}" for i in range(LEVELS - 1, k, -1)])
        slot = F.col(f"_d{k}")
        rows = rows.withColumns({f"_slot{i}": F.coalesce(F.max(F.when(slot == i, F.col("_top"))).over(run), F.lit("")) for i in range(FANOUT)})
        slots = [F.col(f"_slot{i}") for i in range(FANOUT)]
        unfinished = F.col("_size") > FANOUT**k  # more than one node is left on this level
        siblings = F.struct(
            F.concat(*[F.when(slot > i, s).otherwise("") for i, s in enumerate(slots)]).alias("before"),
            F.concat(*[F.when(slot < i, s).otherwise("") for i, s in enumerate(slots)]).alias("after"),
        )
        rows = rows.withColumns({
            f"_step{k}": F.when(unfinished, siblings),
            "_top": F.when(unfinished, F.sha2(F.concat(*slots), 256)).otherwise(F.col("_top")),
        })
    steps = F.filter(F.array(*[f"_step{k}" for k in range(LEVELS)]), lambda s: s.isNotNull())
    return rows.withColumn("_steps", steps).drop(*digits, *[f"_slot{i}" for i in range(FANOUT)], *[f"_step{k}" for k in range(LEVELS)])


def layers(leaves: DataFrame) -> list[DataFrame]:
    """The leaves, the tops of their blocks, the tops of blocks of those, up to one node for each group."""
    found = [leaves]
    largest = leaves.agg(F.max("_size")).first()[0] or 0
    while largest > 1:
        tops = climbed(found[-1]).where(F.col("_place") % BLOCK == 0)
        found.append(staged(tops.select(
            "_group", F.col("_block").alias("_place"), F.ceil(F.col("_size") / BLOCK).alias("_size"), F.col("_top").alias("_hash")
        ), "tree"))
        largest = -(-largest // BLOCK)
    return found


def with_proofs(found: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``_proof``: their own steps, then those of the nodes above them, and the other columns of ``above``.

    ``above`` has ``_group`` and the ``_proof`` of each group's root.
    """
    upper = above.withColumn("_place", F.lit(0).cast("long"))
    if len(found) == 1:
        return found[0].join(*matched(upper, F.col("_place"))).drop("_of", "_at")
    for layer in reversed(found[:-1]):
        rows = climbed(layer).join(*matched(upper.withColumnRenamed("_proof", "_rest"), F.col("_block")))
        upper = rows.withColumn("_proof", F.concat("_steps", "_rest")).drop("_of", "_at", "_rest", "_steps", "_top", "_block")
        if layer is not found[0]:
            upper = upper.drop("_hash", "_size")
    return upper


def matched(upper: DataFrame, place: Column) -> tuple[DataFrame, Column]:
    """What to join, and on what, to give rows the node of their group at ``place``."""
    renamed = upper.withColumnsRenamed({"_group": "_of", "_place": "_at"})
    return renamed, F.col("_group").eqNullSafe(F.col("_of")) & (place == F.col("_at"))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof; null without a leaf."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def manifest(rows: DataFrame, key: str, group: str, fields: list[str], found: dict[str, str] | None = None) -> DataFrame:
    """``key, leaf, subroot, root, proof, found_leaf``: the tree over all rows and the proof of each.

    ``fields`` are hashed into the leaf. ``found`` names, for fields that are to be checked, the column with the value that
    is there now; ``found_leaf`` is hashed from those. ``folded(found_leaf, proof)`` equals ``root`` only if nothing changed.

    Leaves stand in ascending order of ``key``, then of their hash, rows without a key first. Rows without a
    group are a group of their own. Repeated rows are leaves of their own. An empty table gives no rows.
    """
    found = found or {}
    named = {name: F.col(f"`{name}`") for name in {key, group, *fields, *found.values()}}
    leaves = rows.select(
        named[group].alias("_group"), named[key].alias("_key"), record_hash(*[named[f] for f in fields]).alias("_hash"),
        record_hash(*[named[found.get(f, f)] for f in fields]).alias("_now"),
    )
    trees = layers(placed(staged(leaves, "leaves"), ["_key", "_hash"]))
    roots = trees[-1].select("_group", F.col("_hash").alias("_subroot"))
    # The groups' roots are the leaves of one more tree, whose only group is the whole table.
    tops = roots.select(F.lit(0).alias("_group"), F.col("_group").alias("_name"), F.col("_subroot").alias("_hash"))
    whole = layers(placed(tops, ["_name"]))
    steps = "array<struct<before:string,after:string>>"
    root = whole[-1].select("_group", F.col("_hash").alias("_root"), F.array().cast(steps).alias("_proof"))
    above = with_proofs(whole, root).select(F.col("_name").alias("_group"), F.col("_hash").alias("_subroot"), "_root", "_proof")
    return with_proofs(trees, staged(above, "tree")).select(
        F.col("_key").alias(key), F.col("_hash").alias("leaf"), F.col("_subroot").alias("subroot"), F.col("_root").alias("root"),
        F.col("_proof").alias("proof"), F.col("_now").alias("found_leaf"),
    )
