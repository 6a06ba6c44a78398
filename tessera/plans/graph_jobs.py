"""Property-graph jobs over ``graph_nodes``/``graph_edges`` and the ``item_pairs`` edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as G
from tessera.operators.graph import Graph
from tessera.session import checkpoint_root, job_dir, writers
from tessera.sources.graph_store import append_graph, load_graph, save_graph
from tessera.sources.tables import read_table

_BOTH = """
WITH both_ways AS (
  SELECT edge_id, src_id AS here, dst_id AS there, rel_type, props FROM graph_edges
  UNION ALL
  SELECT edge_id, dst_id, src_id, rel_type, props FROM graph_edges WHERE src_id <> dst_id)
"""

NODES_BY_LABEL_SQL = "SELECT node_id, props['item_id'] AS item_id FROM graph_nodes WHERE label = 'Item'"
NODE_BY_ID_SQL = "SELECT node_id, label, props['item_id'] AS item_id FROM graph_nodes WHERE node_id = 0"
NODES_BY_PROPS_SQL = """
SELECT node_id, props['item_id'] AS item_id, props['name'] AS name
FROM graph_nodes WHERE label = 'Item' AND props['item_id'] = '7'
"""
NEIGHBORS_SQL = _BOTH + """
SELECT b.here AS start_id, b.edge_id, b.there AS neighbor_id, t.props['item_id'] AS neighbor_item_id,
       b.props['count'] AS count
FROM both_ways b
JOIN graph_nodes s ON s.node_id = b.here AND s.label = 'Item' AND s.props['item_id'] = '3'
JOIN graph_nodes t ON t.node_id = b.there AND t.label = 'Item'
WHERE b.rel_type = 'co_occurrence'
"""
DELETE_EDGES_SQL = _BOTH + """
SELECT edge_id, src_id, dst_id, rel_type FROM graph_edges
WHERE edge_id NOT IN (
  SELECT b.edge_id FROM both_ways b
  JOIN graph_nodes l ON l.node_id = b.here AND l.label = 'Item' AND l.props['item_id'] = '1'
  JOIN graph_nodes r ON r.node_id = b.there AND r.label = 'Item' AND r.props['item_id'] = '2'
  WHERE b.rel_type = 'co_occurrence')
"""
DELETE_NODES_SQL = """
WITH hit AS (SELECT node_id FROM graph_nodes WHERE label = 'Shop' AND props['city'] = 'Pell'),
busy AS (SELECT count(*) AS n FROM hit WHERE node_id IN (SELECT src_id FROM graph_edges)
                                          OR node_id IN (SELECT dst_id FROM graph_edges))
SELECT (SELECT count(*) FROM hit) AS matched,
       CASE WHEN (SELECT n FROM busy) = 0 THEN (SELECT count(*) FROM hit) ELSE 0 END AS deleted,
       (SELECT n FROM busy) = 0 AS ok
"""
INSERT_NODES_SQL = """
SELECT person_id, (SELECT max(node_id) FROM graph_nodes) + row_number() OVER (ORDER BY person_id) AS node_id,
       'Person' AS label,
       map_from_entries(list_filter([{'k': 'name', 'v': name}, {'k': 'age', 'v': CAST(age AS VARCHAR)},
                                     {'k': 'isMan', 'v': CAST(is_man AS VARCHAR)}], lambda e: e.v IS NOT NULL)) AS props
FROM people
"""
MERGE_NODES_SQL = """
WITH ids AS (SELECT DISTINCT CAST(x AS VARCHAR) AS item_id
             FROM (SELECT src_item AS x FROM item_pairs UNION ALL SELECT dst_item FROM item_pairs)),
absent AS (SELECT item_id FROM ids WHERE item_id NOT IN (
             SELECT props['item_id'] FROM graph_nodes WHERE label = 'Item' AND props['item_id'] IS NOT NULL))
SELECT item_id, (SELECT max(node_id) FROM graph_nodes) + row_number() OVER (ORDER BY item_id) AS node_id
FROM absent
"""
CREATE_PAIRS_SQL = """
WITH r AS (SELECT src_item, dst_item, weight,
                  row_number() OVER (ORDER BY src_item, dst_item, weight NULLS FIRST) - 1 AS pos
           FROM item_pairs)
SELECT src_item, dst_item, weight,
       (SELECT max(node_id) FROM graph_nodes) + 1 + 2 * pos AS left_node_id,
       (SELECT max(node_id) FROM graph_nodes) + 2 + 2 * pos AS right_node_id,
       (SELECT max(edge_id) FROM graph_edges) + 1 + pos AS edge_id
FROM r
"""
LINK_NODES_SQL = """
WITH items AS (SELECT node_id, props['item_id'] AS k FROM graph_nodes WHERE label = 'Item')
SELECT l.node_id AS src_id, r.node_id AS dst_id, CAST(p.weight AS VARCHAR) AS count
FROM item_pairs p JOIN items l ON l.k = CAST(p.src_item AS VARCHAR)
JOIN items r ON r.k = CAST(p.dst_item AS VARCHAR)
"""
DEGREES_SQL = """
SELECT n.node_id,
       (SELECT count(*) FROM graph_edges e WHERE e.src_id = n.node_id) AS out_degree,
       (SELECT count(*) FROM graph_edges e WHERE e.dst_id = n.node_id) AS in_degree
FROM graph_nodes n
"""
TOP_NEIGHBORS_SQL = _BOTH + """
SELECT node_id, rank, neighbor_id, count, edge_id FROM (
  SELECT b.here AS node_id, b.there AS neighbor_id, CAST(b.props['count'] AS BIGINT) AS count, b.edge_id,
         CAST(row_number() OVER (PARTITION BY b.here ORDER BY CAST(b.props['count'] AS BIGINT) DESC,
                                  b.there, b.edge_id) AS INT) AS rank
  FROM both_ways b JOIN graph_nodes n ON n.node_id = b.here AND n.label = 'Item'
  WHERE b.rel_type = 'co_occurrence' AND regexp_full_match(b.props['count'], '-?[0-9]+'))
WHERE rank <= 5
"""
ITEM_PAIR_TOTALS_SQL = """
SELECT least(src_item, dst_item) AS item_a, greatest(src_item, dst_item) AS item_b,
       count(*) AS n_rows, CAST(sum(weight) AS BIGINT) AS total_weight
FROM item_pairs WHERE src_item <> dst_item GROUP BY 1, 2
"""
HOP_DISTANCE_SQL = """
WITH RECURSIVE adj AS (SELECT src_id AS here, dst_id AS there FROM graph_edges
                       UNION SELECT dst_id, src_id FROM graph_edges),
bfs(node_id, hops) AS (
  SELECT node_id, 0 FROM graph_nodes WHERE node_id = 0
  UNION
  SELECT a.there, b.hops + 1 FROM bfs b JOIN adj a ON a.here = b.node_id WHERE b.hops < 3)
SELECT node_id, CAST(min(hops) AS INT) AS hops FROM bfs GROUP BY node_id
"""
CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE adj AS (SELECT src_id AS a, dst_id AS b FROM graph_edges UNION SELECT dst_id, src_id FROM graph_edges),
reach(node_id, other) AS (
  SELECT node_id, node_id FROM graph_nodes
  UNION
  SELECT r.node_id, a.b FROM reach r JOIN adj a ON a.a = r.other)
SELECT node_id, min(other) AS component FROM reach GROUP BY node_id
"""
ITEM_COMPONENTS_SQL = """
WITH RECURSIVE adj AS (SELECT src_item AS a, dst_item AS b FROM item_pairs
                       UNION SELECT dst_item, src_item FROM item_pairs),
reach(item_id, other) AS (
  SELECT DISTINCT a, a FROM adj
  UNION
  SELECT r.item_id, a.b FROM reach r JOIN adj a ON a.a = r.other)
SELECT item_id, min(other) AS component FROM reach GROUP BY item_id
"""
ITEM_GRAPH_SQL = """
WITH e AS (SELECT src_item, dst_item, CAST(weight AS VARCHAR) AS count FROM item_pairs
           WHERE NOT ((src_item = 1 AND dst_item = 2) OR (src_item = 2 AND dst_item = 1)))
SELECT CAST(dst_item AS VARCHAR) AS item_id, count FROM e WHERE src_item = 3
UNION ALL
SELECT CAST(src_item AS VARCHAR), count FROM e WHERE dst_item = 3 AND src_item <> 3
"""
LINK_PATTERNS_SQL = """
SELECT l.node_id AS src_id, r.node_id AS dst_id
FROM graph_nodes l JOIN graph_nodes r
  ON l.label = 'Item' AND l.props['item_id'] = '7' AND r.label = 'Shop' AND r.props['city'] = 'Pell'
"""
PRUNE_EDGES_SQL = """
SELECT edge_id, src_id, dst_id, rel_type FROM graph_edges
WHERE NOT (rel_type = 'co_occurrence' AND coalesce(props['count'], '') = '1'
           AND src_id IN (SELECT node_id FROM graph_nodes WHERE label = 'Item')
           AND dst_id IN (SELECT node_id FROM graph_nodes WHERE label = 'Item'))
"""
NEIGHBORS_BY_EDGE_SQL = f"""
SELECT start_id, edge_id, neighbor_id, neighbor_item_id FROM ({NEIGHBORS_SQL}) WHERE count = '1'
"""
ORDER_ITEM_PAIRS_SQL = """
WITH bought AS (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem WHERE l_partkey IS NOT NULL)
SELECT a.l_partkey AS item_a, b.l_partkey AS item_b, count(*) AS n_orders
FROM bought a JOIN bought b ON a.l_orderkey = b.l_orderkey AND a.l_partkey < b.l_partkey
GROUP BY 1, 2
"""

TRIANGLES_SQL = """
WITH links AS (SELECT DISTINCT least(src_id, dst_id) AS a, greatest(src_id, dst_id) AS b FROM graph_edges e
               JOIN graph_nodes s ON s.node_id = src_id AND s.label = 'Item' JOIN graph_nodes d ON d.node_id = dst_id AND d.label = 'Item'
               WHERE rel_type = 'co_occurrence' AND src_id <> dst_id)
SELECT x.a AS node_a, x.b AS node_b, y.b AS node_c FROM links x JOIN links y ON x.b = y.a JOIN links z ON z.a = x.a AND z.b = y.b
"""

MERGED_DUPLICATES_SQL = """
WITH moved AS (SELECT node_id, CASE WHEN coalesce(cardinality(props), 0) = 0 THEN node_id
                 ELSE min(node_id) OVER (PARTITION BY label, list_sort(map_entries(props))) END AS kept FROM graph_nodes),
     outgoing AS (SELECT kept, count(*) AS n FROM graph_edges JOIN moved ON src_id = node_id GROUP BY kept),
     incoming AS (SELECT kept, count(*) AS n FROM graph_edges JOIN moved ON dst_id = node_id GROUP BY kept)
SELECT m.kept AS node_id, count(*) - 1 AS n_merged, coalesce(any_value(o.n), 0) AS out_degree, coalesce(any_value(i.n), 0) AS in_degree
FROM moved m LEFT JOIN outgoing o ON o.kept = m.kept LEFT JOIN incoming i ON i.kept = m.kept GROUP BY m.kept
"""


def _graph(spark: SparkSession, root: str) -> Graph:
    return Graph(read_table(spark, root, "graph_nodes"), read_table(spark, root, "graph_edges"))


def _pairs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "item_pairs")


def load_edge_list(pairs: DataFrame, label: str = "Item", key_prop: str = "item_id",
                   rel_type: str = "co_occurrence", weight_prop: str = "count") -> Graph:
    """Build a fresh weighted graph from ``src_item, dst_item, weight`` rows.

    One node per distinct item and one directed edge per row (repeats make
    parallel edges).  In a fresh graph the item id itself serves as node id,
    so edges need no join back to the nodes; edge ids are positional.
    """
    ids = (pairs.select(F.col("src_item").alias("node_id"))
           .unionByName(pairs.select(F.col("dst_item").alias("node_id"))).distinct())
    nodes = ids.select("node_id", F.lit(label).alias("label"),
                       F.create_map(F.lit(key_prop), F.col("node_id").cast("string")).alias("props"))
    edges = pairs.select(F.monotonically_increasing_id().alias("edge_id"),
                         F.col("src_item").alias("src_id"), F.col("dst_item").alias("dst_id"),
                         F.lit(rel_type).alias("rel_type"),
                         G.string_props(**{weight_prop: F.col("weight")}).alias("props"))
    return Graph(nodes, edges)


def item_graph_job(spark: SparkSession, root: str, unlink: tuple[int, int] = (1, 2), query: int = 3,
                   out: str | None = None, show: bool = True) -> DataFrame:
    """Reload the item co-occurrence graph, unlink two items, list one item's neighbours.

    The graph is cleared and rebuilt from ``item_pairs`` and saved as one
    snapshot (nodes and edges published together); the edges between the
    two unlinked items are deleted in either direction and saved again.  With
    ``show``, all items are listed in the folder ``items`` of the output.
    Returns ``item_id, count`` for each remaining edge at the query item.
    """
    out = out or job_dir(spark, "item_graph")
    store = f"{out}/graph"
    save_graph(Graph.empty(spark), store)
    save_graph(load_edge_list(_pairs(spark, root)), store)
    g = load_graph(spark, store)
    if show:
        G.nodes_by_label(g, "Item", ["item_id"]).write.mode("overwrite").parquet(f"{out}/items")
        G.find_nodes(g, "Item", {"item_id": str(unlink[1])}, ["item_id"]).show()
    left, right = ("Item", {"item_id": str(unlink[0])}), ("Item", {"item_id": str(unlink[1])})
    save_graph(G.delete_edges(g, left, right, "co_occurrence"), store)
    g = load_graph(spark, store)
    near = G.neighbors(g, ("Item", {"item_id": str(query)}), "co_occurrence", "Item", ["item_id"], ["count"])
    return near.select(F.col("neighbor_item_id").alias("item_id"), "count")


def graph_nodes_by_label(spark: SparkSession, root: str, label: str = "Item",
                         field: str = "item_id") -> DataFrame:
    """All nodes with a label and one property."""
    return G.nodes_by_label(_graph(spark, root), label, [field])


def graph_node_by_id(spark: SparkSession, root: str, node_id: int = 0) -> DataFrame:
    """One node by id with its label and item_id (no row when absent)."""
    return G.node_by_id(_graph(spark, root), node_id, ["item_id"])


def graph_nodes_by_props(spark: SparkSession, root: str, label: str = "Item",
                         props: dict | None = None) -> DataFrame:
    """Nodes of a label whose properties equal the given texts."""
    props = {"item_id": "7"} if props is None else props
    return G.find_nodes(_graph(spark, root), label, props, ["item_id", "name"])


def graph_neighbors(spark: SparkSession, root: str) -> DataFrame:
    """One-hop co_occurrence neighbours (either direction) of Item{item_id: '3'}."""
    near = G.neighbors(_graph(spark, root), ("Item", {"item_id": "3"}), "co_occurrence", "Item",
                       ["item_id"], ["count"])
    return near.select("start_id", "edge_id", "neighbor_id", "neighbor_item_id", "count")


def graph_delete_edges(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete co_occurrence edges between items 1 and 2 in either direction; save a snapshot."""
    out = out or job_dir(spark, "graph_delete_edges")
    g = G.delete_edges(_graph(spark, root), ("Item", {"item_id": "1"}), ("Item", {"item_id": "2"}),
                       "co_occurrence")
    save_graph(g, f"{out}/graph")
    return load_graph(spark, f"{out}/graph").edges.select("edge_id", "src_id", "dst_id", "rel_type")


def graph_delete_nodes(spark: SparkSession, root: str, label: str = "Shop",
                       props: dict | None = None, out: str | None = None) -> DataFrame:
    """Delete nodes matching a pattern unless one still has an edge; save only when ok."""
    out = out or job_dir(spark, "graph_delete_nodes")
    props = {"city": "Pell"} if props is None else props
    g = _graph(spark, root)
    report, remaining = G.delete_nodes(g, label, props)
    report = report.cache()
    if report.first()["ok"]:
        save_graph(Graph(remaining, g.edges), f"{out}/graph")
    return report


def graph_insert_nodes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One new Person node per people row, appended to the graph snapshot."""
    out = out or job_dir(spark, "graph_insert_nodes")
    people = read_table(spark, root, "people")
    props = G.string_props(name=F.col("name"), age=F.col("age"), isMan=F.col("is_man"))
    before = _graph(spark, root)
    save_graph(before, f"{out}/graph")
    _, created = G.insert_nodes(before, people, "Person", props, ["person_id"])
    append_graph(spark, f"{out}/graph", nodes=created.select("node_id", "label", "props"))
    back = load_graph(spark, f"{out}/graph").nodes.where(F.col("label") == "Person")
    ids = created.select("person_id", "node_id")
    return ids.join(back, "node_id").select("person_id", "node_id", "label", "props")


def graph_merge_nodes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Create Item nodes only for item ids no Item node carries yet; append them."""
    out = out or job_dir(spark, "graph_merge_nodes")
    pairs = _pairs(spark, root)
    keys = (pairs.select(F.col("src_item").cast("string").alias("item_id"))
            .unionByName(pairs.select(F.col("dst_item").cast("string").alias("item_id"))))
    before = _graph(spark, root)
    save_graph(before, f"{out}/graph")
    _, created = G.merge_nodes(before, keys, "Item", "item_id")
    append_graph(spark, f"{out}/graph", nodes=created.select("node_id", "label", "props"))
    return created.select("item_id", "node_id")


def graph_create_pairs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Per pair row two new Item nodes and a co_occurrence edge between them, appended together."""
    checkpoint_root(spark)
    out = out or job_dir(spark, "graph_create_pairs")
    g = _graph(spark, root)
    rows = G.next_ids(g.nodes, "node_id", _pairs(spark, root), ["src_item", "dst_item", "weight"],
                      "left_node_id", per_row=2)
    rows = rows.withColumn("right_node_id", F.col("left_node_id") + 1)
    edge_base = g.edges.select(F.coalesce(F.max("edge_id"), F.lit(-1))).scalar()
    rows = rows.withColumn("edge_id", edge_base + 1 + F.col("_pos")).drop("_pos")
    rows = rows.checkpoint()
    nodes = (rows.select(F.col("left_node_id").alias("node_id"), F.col("src_item").alias("item"))
             .unionByName(rows.select(F.col("right_node_id").alias("node_id"), F.col("dst_item").alias("item")))
             .select("node_id", F.lit("Item").alias("label"),
                     F.create_map(F.lit("item_id"), F.col("item").cast("string")).alias("props")))
    edges = rows.select("edge_id", F.col("left_node_id").alias("src_id"), F.col("right_node_id").alias("dst_id"),
                        F.lit("co_occurrence").alias("rel_type"),
                        G.string_props(count=F.col("weight")).alias("props"))
    save_graph(g, f"{out}/graph")
    append_graph(spark, f"{out}/graph", nodes, edges)
    return rows.select("src_item", "dst_item", "weight", "left_node_id", "right_node_id", "edge_id")


def graph_link_nodes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """A co_occurrence edge for every pair of existing Item nodes named by each pair row."""
    out = out or job_dir(spark, "graph_link_nodes")
    pairs = _pairs(spark, root)
    before = _graph(spark, root)
    save_graph(before, f"{out}/graph")
    _, new = G.link(before, pairs, F.col("src_item").cast("string"),
                    F.col("dst_item").cast("string"), "Item", "item_id", "co_occurrence",
                    G.string_props(count=F.col("weight")), ["src_item", "dst_item", "weight"])
    append_graph(spark, f"{out}/graph", edges=new.select("edge_id", "src_id", "dst_id", "rel_type", "props"))
    return new.select("src_id", "dst_id", F.col("props")["count"].alias("count"))


def graph_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Out- and in-degree of every node over all edge types."""
    return G.degrees(_graph(spark, root))


def graph_top_neighbors(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each Item node's ``k`` strongest co_occurrence neighbours in either direction."""
    return G.top_neighbors(_graph(spark, root), "Item", "co_occurrence", "count", k)


def item_pair_totals(spark: SparkSession, root: str) -> DataFrame:
    """Undirected co-occurrence totals per unordered item pair (self-pairs left out)."""
    p = _pairs(spark, root).where(F.col("src_item") != F.col("dst_item"))
    return (p.groupBy(F.least("src_item", "dst_item").alias("item_a"),
                      F.greatest("src_item", "dst_item").alias("item_b"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("weight").alias("total_weight")))


def graph_hop_distance(spark: SparkSession, root: str, start: int = 0, max_hops: int = 3) -> DataFrame:
    """Least hop counts, up to ``max_hops``, from one node over edges in either direction."""
    checkpoint_root(spark)
    return G.hop_distance(_graph(spark, root), start, max_hops)


def graph_connected_components(spark: SparkSession, root: str) -> DataFrame:
    """Every node labelled with the smallest node id of its connected component."""
    checkpoint_root(spark)
    g = _graph(spark, root)
    cc = G.connected_components(g.nodes.select(F.col("node_id").alias("id")),
                                g.edges.select(F.col("src_id").alias("a"), F.col("dst_id").alias("b")))
    return cc.select(F.col("id").alias("node_id"), "component")


def item_components(spark: SparkSession, root: str) -> DataFrame:
    """Items grouped into clusters joined by any co-occurrence pair."""
    checkpoint_root(spark)
    p = _pairs(spark, root)
    ids = p.select(F.col("src_item").alias("id")).unionByName(p.select(F.col("dst_item").alias("id")))
    cc = G.connected_components(ids, p.select(F.col("src_item").alias("a"), F.col("dst_item").alias("b")))
    return cc.select(F.col("id").alias("item_id"), "component")


def graph_link_patterns(spark: SparkSession, root: str, left: tuple[str, dict] = ("Item", {"item_id": "7"}),
                        right: tuple[str, dict] = ("Shop", {"city": "Pell"}), rel_type: str = "sold_by",
                        out: str | None = None) -> DataFrame:
    """Link all nodes of one pattern to all nodes of another, such as one item to every shop of a city."""
    out = out or job_dir(spark, "graph_link_patterns")
    before = _graph(spark, root)
    save_graph(before, f"{out}/graph")
    _, new = G.link_patterns(before, left, right, rel_type)
    append_graph(spark, f"{out}/graph", edges=new)
    return new.select("edge_id", "src_id", "dst_id")


def graph_prune_edges(spark: SparkSession, root: str, edge_props: dict | None = None,
                      out: str | None = None) -> DataFrame:
    """Delete co_occurrence edges between items that carry the given properties (default: pairs seen once)."""
    out = out or job_dir(spark, "graph_prune_edges")
    edge_props = {"count": "1"} if edge_props is None else edge_props
    items = ("Item", {})
    save_graph(G.delete_edges(_graph(spark, root), items, items, "co_occurrence", edge_props), f"{out}/graph")
    return load_graph(spark, f"{out}/graph").edges.select("edge_id", "src_id", "dst_id", "rel_type")


def graph_neighbors_by_edge(spark: SparkSession, root: str, item_id: str = "3",
                            edge_props: dict | None = None) -> DataFrame:
    """One-hop neighbours of an item over only those edges that carry the given properties."""
    edge_props = {"count": "1"} if edge_props is None else edge_props
    return G.neighbors(_graph(spark, root), ("Item", {"item_id": item_id}), "co_occurrence", "Item",
                       ["item_id"], [], edge_props)


def graph_shortest_path(spark: SparkSession, root: str, from_item: str = "1", to_item: str = "1012") -> DataFrame:
    """The nodes of a path with the fewest co_occurrence hops between two items."""
    checkpoint_root(spark)
    return G.shortest_path(_graph(spark, root), ("Item", {"item_id": from_item}), ("Item", {"item_id": to_item}),
                           "co_occurrence", ["item_id"])


def graph_pagerank(spark: SparkSession, root: str) -> DataFrame:
    """Every node's PageRank over edges of all types."""
    checkpoint_root(spark)
    return G.pagerank(_graph(spark, root))


def order_item_graph_job(spark: SparkSession, root: str, out: str | None = None, rows_per_task: int = 500_000) -> DataFrame:
    """Count in how many orders two items are bought together and save that as an item graph.

    The work is cut into more tasks as order lines grow in number, about
    ``rows_per_task`` of them each, so a task needs no more memory for a larger table.
    """
    out = out or job_dir(spark, "order_item_graph")
    lines = read_table(spark, root, "lineitem").where("l_partkey IS NOT NULL")
    tasks = max(writers(spark), -(-lines.count() // rows_per_task))
    bought = lines.select("l_orderkey", F.col("l_partkey").cast("long").alias("item_a")).repartition(tasks, "l_orderkey").distinct()
    pairs = (bought.join(bought.withColumnRenamed("item_a", "item_b"), "l_orderkey").where("item_a < item_b")
             .select("item_a", "item_b").repartition(tasks, "item_a", "item_b")
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("n_orders")))
    nodes = bought.select(F.col("item_a").alias("node_id")).distinct().select(
        "node_id", F.lit("Item").alias("label"), G.string_props(item_id=F.col("node_id")).alias("props"))
    edges = pairs.select(F.monotonically_increasing_id().alias("edge_id"), F.col("item_a").alias("src_id"),
                         F.col("item_b").alias("dst_id"), F.lit("co_occurrence").alias("rel_type"),
                         G.string_props(count=F.col("n_orders")).alias("props"))
    save_graph(Graph(nodes, edges), f"{out}/graph")
    return load_graph(spark, f"{out}/graph").edges.select(
        F.col("src_id").alias("item_a"), F.col("dst_id").alias("item_b"),
        F.col("props")["count"].cast("long").alias("n_orders"))


def graph_triangles(spark: SparkSession, root: str, label: str = "Item", rel_type: str = "co_occurrence") -> DataFrame:
    """Nodes of one label that are linked three by three."""
    checkpoint_root(spark)
    g = _graph(spark, root)
    own = G.match(g.nodes, label).select("node_id")
    links = (g.edges.where(F.col("rel_type") == rel_type).select(F.col("src_id").alias("a"), F.col("dst_id").alias("b"))
             .join(own.withColumnRenamed("node_id", "a"), "a", "left_semi").join(own.withColumnRenamed("node_id", "b"), "b", "left_semi"))
    return G.triangles(links)


def graph_duplicate_merge_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge nodes that were inserted more than once, save the smaller graph and report what each node took over."""
    out = out or job_dir(spark, "graph_duplicate_merge")
    checkpoint_root(spark)
    merged, gone = G.merge_duplicates(_graph(spark, root))
    save_graph(merged, f"{out}/graph")
    taken = gone.groupBy(F.col("kept_id").alias("node_id")).agg(F.count(F.lit(1)).alias("n_merged"))
    return (G.degrees(load_graph(spark, f"{out}/graph")).join(taken, "node_id", "left")
            .select("node_id", F.coalesce("n_merged", F.lit(0)).alias("n_merged"), "out_degree", "in_degree"))
