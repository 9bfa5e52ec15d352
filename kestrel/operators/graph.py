"""Graph operators over edge tables ``(src, dst)``.

All of them are joins and aggregations; iterative ones collect only loop
scalars to the driver and cut lineage with reliable checkpoints.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kestrel.session import fresh_path, materialize, remove_own_path, stored


def mutual_pairs(edges: DataFrame) -> DataFrame:
    """``(user_a, user_b)`` with ``user_a < user_b`` where each follows the other.

    Each directed edge is keyed by its unordered pair and a direction flag, so
    one grouping finds the pairs seen in both directions, with no self-join.
    """
    keyed = edges.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("user_a"),
        F.greatest("src", "dst").alias("user_b"),
        (F.col("src") < F.col("dst")).alias("forward"),
    )
    return (
        keyed.groupBy("user_a", "user_b")
        .agg(F.bool_or("forward").alias("f"), F.bool_or(~F.col("forward")).alias("b"))
        .where(F.col("f") & F.col("b"))
        .select("user_a", "user_b")
    )


def pagerank(
    edges: DataFrame,
    nodes: DataFrame | None = None,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_iter: int = 300,
) -> DataFrame:
    """``(node, rank)``: the PageRank fixed point, ranks summing to 1.

    ``edges`` holds distinct ``(src, dst)`` with ``src != dst``; ``nodes`` holds
    ``node`` and defaults to every id in an edge. A node passes ``damping`` times
    its rank evenly over its out-edges, the rank of nodes without out-edges is
    spread over all nodes, and every node gets ``(1 - damping) / N``. Iterates
    until the L1 change is below ``tol``. Each step's ranks are written as a
    Parquet table in the checkpoint folder and read back, so the plan stays
    one step deep and a lost executor recomputes one step; the table of the
    step before, which nothing reads any more, is then deleted. The step's L1
    change and dangling mass are observed while it is written, so each step
    is one job.

    The edges are worked out and shuffled once, by ``src``, and kept in order; a step moves only ranks and what nodes pass on.
    Its joins are merge joins: sending the ranks to all tasks would take them through the driver in every step.
    """
    # Adaptive execution keeps a partition count that is asked for, so the joins below find the edges in place.
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = edges.select("src", "dst").repartition(partitions, "src").sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    if nodes is None:
        nodes = placed.select(F.col("src").alias("node")).union(placed.select(F.col("dst").alias("node"))).distinct()
    out_degree = placed.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    first = stored(nodes.join(out_degree.hint("merge"), nodes.node == out_degree.src, "left").select("node", "deg"), "first-ranks")
    n = first.count()
    if n == 0:
        return first.select("node", F.lit(None).cast("double").alias("rank"))
    ranks = first.withColumn("rank", F.lit(1.0 / n))
    dangling_mass = first.where(F.col("deg").isNull()).count() / n
    spark = edges.sparkSession
    steps_root = fresh_path(spark, "pagerank")
    for step in range(max_iter):
        contrib = (
            ranks.select("node", (F.col("rank") / F.col("deg")).alias("passed"))
            .join(placed.hint("merge"), F.col("node") == placed.src)
            .groupBy("dst")
            .agg(F.sum("passed").alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        new_rank = F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))
        updated = ranks.join(contrib.hint("merge"), ranks.node == contrib.dst, "left").select(
            "node", "deg", new_rank.alias("rank"), F.abs(new_rank - F.col("rank")).alias("delta")
        )
        stats = Observation(f"pagerank-step-{step}")
        path = f"{steps_root}/step={step:05d}"
        updated.observe(
            stats,
            F.sum("delta").alias("delta"),
            F.sum(F.when(F.col("deg").isNull(), F.col("rank"))).alias("dangling"),
        ).write.parquet(path)
        ranks = spark.read.parquet(path).drop("delta")
        if step > 0:
            remove_own_path(spark, f"{steps_root}/step={step - 1:05d}")
        dangling_mass = stats.get["dangling"] or 0.0
        if stats.get["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still change by {tol} or more after {max_iter} steps")
    placed.unpersist()
    return ranks.select("node", "rank")


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``(node, component_id, component_size)`` for undirected ``(src, dst)`` edges.

    Uses alternating large-star and small-star rounds (Kiveris et al., 2014),
    which need a logarithmic number of rounds. ``component_id`` is the smallest
    node of the component. ``nodes`` defaults to every id in an edge.
    """
    if nodes is None:
        nodes = edges.select(F.col("src").alias("node")).union(
            edges.select(F.col("dst").alias("node"))
        ).distinct()
    current = materialize(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
    )
    while True:
        both = current.select(F.col("u").alias("x"), F.col("v").alias("y")).union(
            current.select(F.col("v").alias("x"), F.col("u").alias("y"))
        )
        star_min = both.groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))
        large = (
            both.where(F.col("y") > F.col("x"))
            .join(star_min, "x")
            .select(F.col("y").alias("u"), F.col("m").alias("v"))
            .distinct()
        )
        small_min = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (
            large.join(small_min, "u")
            .select(F.col("v").alias("a"), F.col("m").alias("b"))
            .union(small_min.select(F.col("u").alias("a"), F.col("m").alias("b")))
            .where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
            .distinct()
        )
        nxt = materialize(small)
        changed = (
            nxt.join(current, ["u", "v"], "left_anti").limit(1).count()
            + current.join(nxt, ["u", "v"], "left_anti").limit(1).count()
        )
        current = nxt
        if changed == 0:
            break
    labels = current.groupBy("u").agg(F.min("v").alias("root"))
    assigned = nodes.join(labels, nodes.node == labels.u, "left").select(
        "node", F.coalesce(F.col("root"), F.col("node")).alias("component_id")
    )
    sizes = assigned.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return assigned.join(sizes, "component_id").select("node", "component_id", "component_size")


def two_hop_reach(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """``(target, direct, two_hop)`` over distinct follow edges ``(src -> dst)``.

    ``direct`` counts the distinct followers of the target; ``two_hop`` counts
    distinct users, other than the target and its direct followers, who follow
    a direct follower. ``targets`` holds a short list of ids in column ``target``;
    they are collected once, so each id gets a fixed bit. More than 64 ids take
    one mask, and one pass over the edges, for each 64.

    Paths are never enumerated. Each target gets a bit; a user's mask holds
    the bits of the targets it follows. OR-ing the masks of a user's followees
    gives the targets it reaches in two steps, so every step is one join or
    one partially aggregated grouping per edge, whatever the fan-out of a
    heavily followed user.
    """
    ids = sorted(r["target"] for r in targets.select("target").distinct().collect())
    if len(ids) > 64:
        schema = targets.select("target").schema
        parts = [edges.sparkSession.createDataFrame([(t,) for t in ids[k : k + 64]], schema) for k in range(0, len(ids), 64)]
        return reduce(DataFrame.union, [two_hop_reach(edges, part) for part in parts])
    # Bit i of a mask stands for the i-th target; bit 63 is the sign bit of a long.
    rows = [(t, (1 << i) - (1 << 64) if i == 63 else 1 << i) for i, t in enumerate(ids)]
    indexed = edges.sparkSession.createDataFrame(rows, "target long, bit long")
    direct = edges.join(indexed, edges.dst == indexed.target).select(F.col("src").alias("node"), "target", "bit")
    masks = direct.groupBy("node").agg(F.bit_or("bit").alias("follows"))
    reach = (
        edges.join(masks, edges.dst == masks.node)
        .groupBy(F.col("src").alias("node"))
        .agg(F.bit_or("follows").alias("reached"))
    )
    own = indexed.select(F.col("target").alias("node"), F.col("bit").alias("self"))
    beyond = (
        reach.join(masks, "node", "left")
        .join(own, "node", "left")
        .select(
            (
                F.col("reached")
                .bitwiseAND(F.bitwise_not(F.coalesce("follows", F.lit(0).cast("long"))))
                .bitwiseAND(F.bitwise_not(F.coalesce("self", F.lit(0).cast("long"))))
            ).alias("bits")
        )
        .where(F.col("bits") != 0)
    )
    per_bit = beyond.select(
        F.explode(
            F.filter(
                F.expr("transform(sequence(0, 63), i -> shiftleft(CAST(1 AS BIGINT), i))"),
                lambda b: (F.col("bits").bitwiseAND(b)) != 0,
            )
        ).alias("bit")
    ).groupBy("bit").agg(F.count(F.lit(1)).alias("two_hop"))
    direct_n = direct.groupBy("bit").agg(F.count(F.lit(1)).alias("direct"))
    return (
        indexed.join(direct_n, "bit", "left")
        .join(per_bit, "bit", "left")
        .select(
            "target",
            F.coalesce("direct", F.lit(0)).cast("long").alias("direct"),
            F.coalesce("two_hop", F.lit(0)).cast("long").alias("two_hop"),
        )
    )
