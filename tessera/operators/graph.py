"""A property graph kept as two DataFrames.

``nodes(node_id long, label string, props map<string,string>)`` and
``edges(edge_id long, src_id long, dst_id long, rel_type string, props map<string,string>)``.
Property values are strings; a null property is left out of the map.  Edges
are directed when created, while matching for deletion and traversal ignores
direction through the *two-way view*: every edge plus its reverse, where a
self-loop appears once.  Changes return a new ``Graph``; nothing is updated
in place.

A *pattern* is a label plus property equalities, e.g. ``("Item", {"item_id": "3"})``;
an empty property dict matches every node of the label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordered import positions, running_total, top_k_per_group

NODE_SCHEMA = "node_id bigint, label string, props map<string,string>"
EDGE_SCHEMA = "edge_id bigint, src_id bigint, dst_id bigint, rel_type string, props map<string,string>"


@dataclass(frozen=True)
class Graph:
    nodes: DataFrame
    edges: DataFrame

    @staticmethod
    def empty(spark: SparkSession) -> "Graph":
        return Graph(spark.createDataFrame([], NODE_SCHEMA), spark.createDataFrame([], EDGE_SCHEMA))


def string_props(**cols: Column) -> Column:
    """A property map of string values; entries whose value is null are left out."""
    pairs = []
    for k, c in cols.items():
        pairs += [F.lit(k), c.cast("string")]
    return F.map_filter(F.create_map(*pairs).cast("map<string,string>"), lambda k, v: v.isNotNull())


def match(nodes: DataFrame, label: str, props: dict | None = None) -> DataFrame:
    """Nodes with exactly ``label`` whose properties equal every given text."""
    return nodes.where((F.col("label") == label) & has_props(props))


def has_props(props: dict | None) -> Column:
    """Every given property exists with exactly that text; no properties match everything."""
    cond = F.lit(True)
    for k, v in (props or {}).items():
        cond = cond & (F.col("props")[k] == F.lit(str(v)))
    return cond


def nodes_by_label(g: Graph, label: str, fields: list[str]) -> DataFrame:
    return match(g.nodes, label).select("node_id", *[F.col("props")[f].alias(f) for f in fields])


def node_by_id(g: Graph, node_id: int, fields: list[str]) -> DataFrame:
    return g.nodes.where(F.col("node_id") == node_id).select(
        "node_id", "label", *[F.col("props")[f].alias(f) for f in fields])


def find_nodes(g: Graph, label: str, props: dict, fields: list[str]) -> DataFrame:
    return match(g.nodes, label, props).select(
        "node_id", *[F.col("props")[f].alias(f) for f in fields])


def two_way(edges: DataFrame, rel_type: str | None = None, edge_props: dict | None = None) -> DataFrame:
    """``edge_id, here, there, rel_type, props``: each edge from both ends, self-loops once."""
    e = edges if rel_type is None else edges.where(F.col("rel_type") == rel_type)
    e = e.where(has_props(edge_props))
    fwd = e.select("edge_id", F.col("src_id").alias("here"), F.col("dst_id").alias("there"),
                   "rel_type", "props")
    back = e.where(F.col("src_id") != F.col("dst_id")).select(
        "edge_id", F.col("dst_id").alias("here"), F.col("src_id").alias("there"), "rel_type", "props")
    return fwd.unionByName(back)


def neighbors(g: Graph, start: tuple[str, dict], rel_type: str, target_label: str,
              node_fields: list[str], edge_fields: list[str], edge_props: dict | None = None) -> DataFrame:
    """One hop in either direction: one row per start node and edge that has all of ``edge_props``."""
    starts = match(g.nodes, *start).select(F.col("node_id").alias("here"))
    targets = g.nodes.where(F.col("label") == target_label).select(
        F.col("node_id").alias("there"), *[F.col("props")[f].alias(f"neighbor_{f}") for f in node_fields])
    hops = two_way(g.edges, rel_type, edge_props).join(starts, "here", "left_semi")
    out = hops.join(targets, "there")
    return out.select(F.col("here").alias("start_id"), "edge_id", F.col("there").alias("neighbor_id"),
                      *[f"neighbor_{f}" for f in node_fields],
                      *[F.col("props")[f].alias(f) for f in edge_fields])


def delete_edges(g: Graph, left: tuple[str, dict], right: tuple[str, dict], rel_type: str,
                 edge_props: dict | None = None) -> Graph:
    """Remove ``rel_type`` edges with all of ``edge_props`` joining a ``left`` and a ``right`` node, in either direction."""
    lefts = match(g.nodes, *left).select(F.col("node_id").alias("here"))
    rights = match(g.nodes, *right).select(F.col("node_id").alias("there"))
    doomed = (two_way(g.edges, rel_type, edge_props).join(lefts, "here", "left_semi")
              .join(rights, "there", "left_semi").select("edge_id"))
    return Graph(g.nodes, g.edges.join(doomed, "edge_id", "left_anti"))


def delete_nodes(g: Graph, label: str, props: dict) -> tuple[DataFrame, DataFrame]:
    """Delete matching nodes unless any of them is still an edge endpoint.

    Returns a one-row report ``matched, deleted, ok`` and the nodes that
    remain if the deletion goes ahead; callers keep the old nodes when
    ``ok`` is false.
    """
    hit = match(g.nodes, label, props).select("node_id")
    ends = (g.edges.select(F.col("src_id").alias("node_id"))
            .unionByName(g.edges.select(F.col("dst_id").alias("node_id"))))
    busy = ends.join(hit, "node_id", "left_semi").distinct().withColumn("_busy", F.lit(1))
    flagged = hit.join(busy, "node_id", "left")
    report = (flagged.agg(F.count(F.lit(1)).alias("matched"), F.count("_busy").alias("busy"))
              .select("matched",
                      F.when(F.col("busy") == 0, F.col("matched")).otherwise(F.lit(0)).cast("long")
                      .alias("deleted"),
                      (F.col("busy") == 0).alias("ok")))
    return report, g.nodes.join(hit, "node_id", "left_anti")


def next_ids(existing: DataFrame, id_col: str, rows: DataFrame, order_cols: list[str],
             out_col: str, per_row: int = 1) -> DataFrame:
    """Give each row new ids above every existing id: ``max + 1 + per_row * position``.

    Positions come from a distributed ranking (no single-task window), so the
    ids are deterministic for a given input and ordering.
    """
    top = existing.select(F.coalesce(F.max(id_col), F.lit(-1))).scalar()
    ranked = positions(rows, None, order_cols, "_pos")
    return ranked.withColumn(out_col, top + 1 + F.col("_pos") * per_row)


def insert_nodes(g: Graph, rows: DataFrame, label: str, props: Column,
                 order_cols: list[str]) -> tuple[Graph, DataFrame]:
    """Always create one node per row (equal nodes included); returns graph and rows with ``node_id``."""
    created = next_ids(g.nodes, "node_id", rows.withColumn("props", props), order_cols, "node_id")
    created = created.withColumn("label", F.lit(label)).drop("_pos")
    return Graph(g.nodes.unionByName(created.select("node_id", "label", "props")), g.edges), created


def merge_nodes(g: Graph, keys: DataFrame, label: str, key_prop: str) -> tuple[Graph, DataFrame]:
    """Create a node for every distinct key value that no ``label`` node carries yet.

    ``keys`` has one string column named ``key_prop``.
    """
    present = g.nodes.where(F.col("label") == label).select(F.col("props")[key_prop].alias(key_prop))
    absent = keys.distinct().join(present, key_prop, "left_anti")
    return insert_nodes(g, absent, label, F.create_map(F.lit(key_prop), F.col(key_prop)), [key_prop])


def link(g: Graph, rows: DataFrame, left_key: Column, right_key: Column, label: str, key_prop: str,
         rel_type: str, props: Column, order_cols: list[str]) -> tuple[Graph, DataFrame]:
    """Per row, one edge from every ``label`` node matching ``left_key`` to every one matching ``right_key``.

    Equi-joins on the key property; a key held by very many equal nodes is
    split by adaptive skew-join handling rather than sent to one task.  New ids
    follow ``order_cols``, then the two nodes.  They are reserved per row, so the
    edges themselves, often far more than rows and nodes, are never shuffled.
    """
    keyed = g.nodes.where(F.col("label") == label).select("node_id", F.col("props")[key_prop].alias("_k")).where("_k is not null")
    placed = positions(keyed, "_k", "node_id", "_at")
    sizes = keyed.groupBy("_k").agg(F.count(F.lit(1)).alias("_n"))
    ends = {side: [d.select(F.col("_k").alias(f"_{side}k"), *[F.col(c).alias(f"_{side}{c}") for c in d.columns if c != "_k"])
                   for d in (sizes, placed)] for side in "lr"}
    r = (rows.withColumn("_lk", left_key).withColumn("_rk", right_key).withColumn("_props", props)
         .join(ends["l"][0], "_lk").join(ends["r"][0], "_rk").withColumn("_new", F.col("_l_n") * F.col("_r_n")))
    top = g.edges.select(F.coalesce(F.max("edge_id"), F.lit(-1))).scalar()
    reserved = running_total(r, None, order_cols, "_new", "_end")
    edge_id = top + 1 + F.col("_end") - F.col("_new") + F.col("_l_at") * F.col("_r_n") + F.col("_r_at")
    new = reserved.join(ends["l"][1], "_lk").join(ends["r"][1], "_rk").select(
        edge_id.alias("edge_id"), F.col("_lnode_id").alias("src_id"), F.col("_rnode_id").alias("dst_id"),
        F.lit(rel_type).alias("rel_type"), F.col("_props").alias("props"), *order_cols)
    return Graph(g.nodes, g.edges.unionByName(new.drop(*order_cols))), new


def link_patterns(g: Graph, left: tuple[str, dict], right: tuple[str, dict], rel_type: str,
                  props: dict | None = None) -> tuple[Graph, DataFrame]:
    """One new edge from every node matching ``left`` to every node matching ``right``.

    The result is by definition every pair of the two matched sets, so the
    patterns should be as narrow as the links that are wanted.
    """
    lefts = match(g.nodes, *left).select(F.col("node_id").alias("src_id"))
    rights = match(g.nodes, *right).select(F.col("node_id").alias("dst_id"))
    new = next_ids(g.edges, "edge_id", lefts.crossJoin(rights), ["src_id", "dst_id"], "edge_id")
    values = string_props(**{k: F.lit(v) for k, v in (props or {}).items()})
    new = new.select("edge_id", "src_id", "dst_id", F.lit(rel_type).alias("rel_type"), values.alias("props"))
    return Graph(g.nodes, g.edges.unionByName(new)), new


def degrees(g: Graph) -> DataFrame:
    """Out- and in-degree per node from one aggregation over nodes and both edge ends."""
    z = F.lit(0).cast("long")
    o = F.lit(1).cast("long")
    rows = (g.nodes.select("node_id", o.alias("is_node"), z.alias("o"), z.alias("i"))
            .unionByName(g.edges.select(F.col("src_id").alias("node_id"), z.alias("is_node"),
                                        o.alias("o"), z.alias("i")))
            .unionByName(g.edges.select(F.col("dst_id").alias("node_id"), z.alias("is_node"),
                                        z.alias("o"), o.alias("i"))))
    return (rows.groupBy("node_id").agg(F.max("is_node").alias("is_node"),
                                        F.sum("o").alias("out_degree"), F.sum("i").alias("in_degree"))
            .where(F.col("is_node") == 1).drop("is_node"))


def top_neighbors(g: Graph, label: str, rel_type: str, weight_prop: str, k: int = 5) -> DataFrame:
    """Per ``label`` node, its ``k`` heaviest edges in either direction (integer weights only)."""
    w = F.col("props")[weight_prop]
    e = (two_way(g.edges, rel_type).where(w.rlike(r"^-?[0-9]+$"))
         .withColumn("count", w.try_cast("bigint"))
         .where(F.col("count").isNotNull())
         .select(F.col("here").alias("node_id"), F.col("there").alias("neighbor_id"), "count", "edge_id"))
    order = [F.desc("count"), F.asc("neighbor_id"), F.asc("edge_id")]
    top = top_k_per_group(e, "node_id", order, k, salt_col="edge_id")
    items = g.nodes.where(F.col("label") == label).select("node_id")
    return top.join(items, "node_id", "left_semi").select("node_id", "rank", "neighbor_id", "count", "edge_id")


def hop_distance(g: Graph, start: int, max_hops: int = 3) -> DataFrame:
    """Least hop count (0 to ``max_hops``) from ``start`` over edges in either direction.

    Breadth-first: each round joins only the current frontier with the
    two-way edge view and drops nodes already reached.
    """
    adj = two_way(g.edges).select("here", "there")
    seen = g.nodes.where(F.col("node_id") == start).select("node_id", F.lit(0).alias("hops"))
    frontier = seen.select(F.col("node_id").alias("here"))
    for hop in range(1, max_hops + 1):
        nxt = (adj.join(frontier, "here", "left_semi").select(F.col("there").alias("node_id"))
               .distinct().join(seen, "node_id", "left_anti"))
        nxt = nxt.withColumn("hops", F.lit(hop)).checkpoint() if hop < max_hops else nxt.withColumn(
            "hops", F.lit(hop))
        seen = seen.unionByName(nxt)
        frontier = nxt.select(F.col("node_id").alias("here"))
    return seen.select("node_id", F.col("hops").cast("int"))


def shortest_path(g: Graph, start: tuple[str, dict], end: tuple[str, dict], rel_type: str,
                  fields: list[str]) -> DataFrame:
    """``pos, node_id`` and ``fields`` of one path with the fewest edges from a ``start`` to an ``end`` node.

    Edges count in either direction.  A breadth-first search from the end
    nodes stores every level until it meets a start node.  The path then
    steps down the levels, each time to the smallest node id, which gives the
    smallest of all shortest paths.  Only the path itself reaches the driver.
    """
    spark = g.nodes.sparkSession
    steps = two_way(g.edges, rel_type).select("here", "there").distinct().checkpoint()
    starts = match(g.nodes, *start).select("node_id").checkpoint()
    levels = [match(g.nodes, *end).select("node_id").checkpoint()]
    seen = levels[0]
    while (first := levels[-1].join(starts, "node_id", "left_semi").agg(F.min("node_id")).first()[0]) is None:
        reached = (steps.join(levels[-1].select(F.col("node_id").alias("here")), "here", "left_semi")
                   .select(F.col("there").alias("node_id")).distinct()
                   .join(seen, "node_id", "left_anti").checkpoint())
        if reached.isEmpty():
            return _path(spark, [], g.nodes, fields)
        levels.append(reached)
        seen = seen.unionByName(reached)
    path = [first]
    for level in reversed(levels[:-1]):
        near = steps.where(F.col("here") == path[-1]).select(F.col("there").alias("node_id"))
        path.append(near.join(level, "node_id", "left_semi").agg(F.min("node_id")).first()[0])
    return _path(spark, path, g.nodes, fields)


def _path(spark: SparkSession, path: list[int], nodes: DataFrame, fields: list[str]) -> DataFrame:
    on_path = spark.createDataFrame(list(enumerate(path)), "pos int, node_id bigint")
    return on_path.join(nodes, "node_id").select("pos", "node_id", *[F.col("props")[f].alias(f) for f in fields])


def pagerank(g: Graph, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """``node_id, rank``: PageRank over the stored edge direction; ranks sum to 1.

    Parallel edges and self-loops count each; the rank of nodes without
    outgoing edges is spread over all nodes.  Rounds go on until no rank
    changes by more than the relative ``tolerance``.  Edges are divided by their
    source once, so a round moves only ranks.

    Where few edges leave a group of nodes, its error shrinks only by ``damping`` a
    round.  After 12 and 24 rounds most of that part is taken out: over four rounds it
    shrinks by ``damping ** 4``, so two sets of ranks four rounds apart tell its size.
    """
    parts = int(g.nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = g.edges.groupBy("src_id").agg(F.count(F.lit(1)).alias("n_out"))
    shares = (g.edges.groupBy("src_id", "dst_id").agg(F.count(F.lit(1)).alias("n")).join(out, "src_id")
              .select("src_id", "dst_id", (F.col("n") / F.col("n_out")).alias("share"))
              .repartition(parts, "src_id").sortWithinPartitions("src_id").persist())
    n = g.nodes.count()
    ranks = (g.nodes.select("node_id").join(out.select(F.col("src_id").alias("node_id"), "n_out"), "node_id", "left")
             .select("node_id", F.col("n_out").isNull().alias("sink"), F.lit(1.0 / max(n, 1)).alias("rank"))
             .checkpoint())
    change, done = 1.0 if n else 0.0, 0
    while change > tolerance:
        idle = ranks.where("sink").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        given = (shares.join(ranks.select("node_id", "rank"), F.col("src_id") == F.col("node_id"))
                 .groupBy(F.col("dst_id").alias("node_id")).agg(F.sum(F.col("rank") * F.col("share")).alias("given")))
        rank = F.lit((1 - damping) / n + damping * idle / n) + damping * F.coalesce("given", F.lit(0.0))
        both = (ranks.withColumnRenamed("rank", "before").join(given, "node_id", "left")
                .select("node_id", "sink", "before", rank.alias("rank")).checkpoint())
        change = both.agg(F.max(F.abs(F.col("rank") / F.col("before") - 1))).first()[0]
        ranks, done = both.drop("before"), done + 1
        if done in (8, 20):
            earlier = ranks.select("node_id", F.col("rank").alias("earlier"))
        elif done in (12, 24) and change > tolerance:
            limit = (F.col("rank") - damping ** 4 * F.col("earlier")) / (1 - damping ** 4)
            ranks = (ranks.join(earlier, "node_id")
                     .select("node_id", "sink", F.when(limit > 0, limit).otherwise(F.col("rank")).alias("rank")).checkpoint())
    shares.unpersist()
    return ranks.select("node_id", "rank")


def triangles(links: DataFrame) -> DataFrame:
    """``node_a < node_b < node_c`` of which each two are linked; ``links`` has ``a, b`` (direction and repeats ignored).

    Every link points from the node with fewer links to the one with more (ties: to
    the larger id), and wedges are only formed at their first node.  No node then has
    more than ``sqrt(2 * links)`` outgoing links, so a hub costs no more than others.
    """
    pairs = links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    degree = (pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n")))
    a, b = (degree.select(F.col("id").alias(c), F.struct("n", "id").alias(f"place_{c}")) for c in "ab")
    ranked = pairs.join(a, "a").join(b, "b")
    out = ranked.select(F.least("place_a", "place_b").alias("low"), F.greatest("place_a", "place_b").alias("high")).checkpoint()
    first, second = out.select("low", F.col("high").alias("x")), out.select("low", F.col("high").alias("y"))
    closing = out.select(F.col("low").alias("x"), F.col("high").alias("y"))
    found = first.join(second, "low").where("x < y").join(closing, ["x", "y"], "left_semi")
    ids = F.sort_array(F.array("low.id", "x.id", "y.id"))
    return found.select(*[ids[i].alias(f"node_{c}") for i, c in enumerate("abc")])


def merge_duplicates(g: Graph) -> tuple[Graph, DataFrame]:
    """Merge nodes with the same label and properties into the one with the smallest id.

    Every edge stays and moves with its ends, so parallel edges and self-loops can
    arise.  Nodes without properties are never duplicates.  Also returns ``node_id,
    kept_id`` of the nodes that went.
    """
    content = g.nodes.where(F.size("props") > 0).select("node_id", "label", F.array_sort(F.map_entries("props")).alias("content"))
    kept = content.groupBy("label", "content").agg(F.min("node_id").alias("kept_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    same = [F.col(f"c.{x}").eqNullSafe(F.col(f"k.{x}")) for x in ("label", "content")]
    gone = (content.alias("c").join(kept.alias("k"), same[0] & same[1]).where("node_id <> kept_id")
            .select("node_id", "kept_id").checkpoint())
    edges = g.edges
    for end in ("src_id", "dst_id"):
        edges = (edges.join(gone.select(F.col("node_id").alias(end), "kept_id"), end, "left")
                 .withColumn(end, F.coalesce("kept_id", end)).drop("kept_id"))
    return Graph(g.nodes.join(gone, "node_id", "left_anti"), edges.select(g.edges.columns)), gone


def connected_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """``id, component``: the smallest id connected to each vertex.

    ``vertices`` has a column ``id``; ``links`` has ``a, b`` (direction ignored).
    Uses the alternating large-star / small-star rounds of Kiveris et al.
    (2014), which converge in O(log^2 n) rounds; every step is a group-by and
    a join, and each round is checkpointed to cut the lineage.  Minima are joined
    where their links already lie, so none of them pass through the driver.  The loop ends
    when the link set is a forest of stars whose centres are never leaves and
    whose leaves have one centre each; each centre is then its component's
    minimum.
    """
    e = (links.where(F.col("a") != F.col("b"))
         .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    while True:
        e = _large_star(e)
        e = _small_star(e).checkpoint()
        # after small-star every link is (leaf, centre) with centre < leaf
        leaf, centre = e.select(F.col("a").alias("id"), F.lit(1).alias("as_leaf")), e.select(F.col("b").alias("id"), F.lit(0).alias("as_leaf"))
        roles = leaf.unionByName(centre).groupBy("id").agg(F.sum("as_leaf").alias("n_leaf"), F.min("as_leaf").alias("only_leaf"))
        if roles.where("n_leaf > 1 or n_leaf = 1 and only_leaf = 0").isEmpty():
            break
    labels = e.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return (vertices.select("id").distinct().join(labels.hint("merge"), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))


def _large_star(e: DataFrame) -> DataFrame:
    both = e.select("a", "b").unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    m = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return (both.join(m.hint("merge"), "a").where(F.col("b") > F.col("a"))
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(e: DataFrame) -> DataFrame:
    # orient each link as (big, small)
    d = e.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    leaves = d.join(m.hint("merge"), "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return leaves.unionByName(centre).distinct()
