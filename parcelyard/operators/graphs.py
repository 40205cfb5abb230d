"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to shared storage, which truncates the query plan and lets a job survive executor loss.
The algorithms run until convergence, with no iteration limit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelyard.operators.joins import join_lookup, aggregate_by_keys
from parcelyard.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected two-column ``edges`` with its ``component``, the smallest connected node.

    Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) reduce each
    component to a star in a logarithmic number of iterations, without increasing the edge count. Nodes that have only
    self-loops are excluded.
    """
    cols = edges.columns
    pairs = (
        edges.select(F.greatest(*cols).alias("high"), F.least(*cols).alias("low"))
        .filter("high != low")
        .distinct()
    )
    pairs = materialize(pairs, "components")
    while not _is_star_forest(pairs):
        pairs = materialize(_small_star(_large_star(pairs)), "components")
    centres = pairs.select(
        F.col("low").alias("node"), F.col("low").alias("component")
    ).distinct()
    return pairs.toDF("node", "component").union(centres)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` per connected ``source`` and ``target``, and the fewest hops (``links``) at that cost.

    ``edges`` has one row per ``source`` and ``target`` with a non-negative ``cost``. Each iteration adds one hop, and
    only to the paths that improved in the previous iteration.
    """
    paths = edges.filter("source != target").select(
        "source", "target", "cost", F.lit(1).alias("links"), F.lit(True).alias("is_new")
    )
    hops = edges.select(
        F.col("source").alias("target"),
        F.col("target").alias("next"),
        F.col("cost").alias("extra"),
    )
    while True:
        extended_paths = (
            paths.filter("is_new")
            .join(hops, "target")
            .filter("next != source")
            .select(
                "source",
                "next",
                F.col("cost") + F.col("extra"),
                F.col("links") + 1,
                "is_new",
            )
        )
        best_paths = (
            paths.withColumn("is_new", F.lit(False))
            .union(extended_paths)
            .groupBy("source", "target")
            .agg(F.min(F.struct("cost", "links", "is_new")).alias("best"))
            .select("source", "target", "best.*")
        )
        paths = materialize(best_paths, "routes")
        if _no_rows_match(paths, "is_new"):
            return paths.drop("is_new")


def traverse_hierarchy(nodes: DataFrame) -> DataFrame:
    """Follow ``parent`` links from each ``node`` and roll ``weight`` up the hierarchy.

    ``nodes`` has one row per node, including parents; a root has a null parent. The result has ``node``, ``root`` and
    ``depth`` (both null if the path leads into a cycle) and ``total``, the combined weight of the node and all its
    descendants.

    Uses pointer jumping: each iteration adds a node's total to the ancestor it points to and doubles the jump
    distance, so a hierarchy of any depth takes a logarithmic number of iterations over one row per node.
    """
    state = nodes.select(
        "node",
        F.col("parent").alias("ahead"),
        F.col("node").alias("root"),
        F.col("parent").isNotNull().cast("long").alias("depth"),
        F.col("node").alias("least_passed"),
        F.col("weight").cast("decimal(38,0)").alias("total"),
        "weight",
        F.lit(True).alias("is_reached"),
    )
    while True:
        state = materialize(_pointer_jump(state), "hierarchy")
        if _no_rows_match(state, "is_moving"):
            break

    # Nodes that are still pointed to lie on cycles. Each one's total covers its cycle and every node leading into it.
    cycle_nodes = state.filter("is_reached").select(
        "node", F.col("least_passed").alias("loop")
    )
    state = join_lookup(state, cycle_nodes, {"node": "ahead"})
    cycle_totals = aggregate_by_keys(
        state, ["loop"], F.sum("weight").alias("loop_total")
    )
    has_root = F.col("ahead").isNull()
    return join_lookup(
        state, cycle_totals, {"loop": "loop"}, only_if=F.col("is_reached")
    ).select(
        "node",
        F.when(has_root, F.col("root")).alias("root"),
        F.when(has_root, F.col("depth")).cast("int").alias("depth"),
        F.coalesce("loop_total", "total").cast("long").alias("total"),
    )


def _no_rows_match(df: DataFrame, condition: str) -> bool:
    return df.filter(condition).count() == 0


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node is either a star centre with only larger neighbours, or a leaf with one edge to a centre."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    return _no_rows_match(degrees, "is_high = 1 AND links > 1")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_nodes = aggregate_by_keys(edges, ["high"], F.min("low").alias("smallest"))
    return join_lookup(edges, min_nodes, {"high": "low"}).select(
        "high", F.coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(
        aggregate_by_keys(edges, ["high"], F.min("low").alias("smallest")), "high"
    )
    high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(high.alias("high"), F.col("smallest").alias("low")).distinct()


def _pointer_jump(state: DataFrame) -> DataFrame:
    """Extend each node's path with the path of the ancestor it points to, doubling the path length n.

    - ``ahead`` is the ancestor n steps up, or null if the path ends earlier, at ``root`` after ``depth`` steps.
    - ``least_passed`` is the smallest node on the path. It converges to the same value for all nodes of a cycle.
    - ``total`` is the combined weight of the nodes fewer than n steps below.
    - ``is_reached`` is true if some node pointed to this one. At convergence, this holds only for nodes on cycles.
    - ``is_moving`` is true if ``is_reached`` or ``least_passed`` has not converged, so another iteration is needed.
    """
    ancestors = state.select(
        "node", F.struct("ahead", "root", "depth", "least_passed").alias("far")
    )
    subtotals = state.groupBy("ahead").agg(F.sum("total").alias("handed"))
    joined = join_lookup(
        join_lookup(state, ancestors, {"node": "ahead"}), subtotals, {"ahead": "node"}
    )
    was_reached = F.col("is_reached")
    now_reached = F.col("handed").isNotNull()
    cycle_id_differs = now_reached & ~F.col("least_passed").eqNullSafe(
        F.col("far.least_passed")
    )
    return joined.select(
        "node",
        "far.ahead",
        F.coalesce("far.root", "root").alias("root"),
        (F.col("depth") + F.coalesce("far.depth", F.lit(0))).alias("depth"),
        F.least("least_passed", "far.least_passed").alias("least_passed"),
        (F.col("total") + F.coalesce("handed", F.lit(0))).alias("total"),
        "weight",
        now_reached.alias("is_reached"),
        ((now_reached != was_reached) | cycle_id_differs).alias("is_moving"),
    )
