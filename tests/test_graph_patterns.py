"""Patterns with edge properties, links between patterns, paths, ranks and appended graph snapshots."""

import os

import numpy as np
import pytest

from tessera.operators import graph as G
from tessera.plans import graph_jobs
from tests.oracle import assert_same, data_root, duck


def graph(spark, nodes, edges):
    return G.Graph(spark.createDataFrame(nodes, G.NODE_SCHEMA), spark.createDataFrame(edges, G.EDGE_SCHEMA))


def items(*ids):
    return [(i, "Item", {"item_id": str(i)}) for i in ids]


def edge(edge_id, src, dst, **props):
    return (edge_id, src, dst, "co_occurrence", props)


@pytest.mark.parametrize("job,sql", [
    (graph_jobs.graph_prune_edges, graph_jobs.PRUNE_EDGES_SQL),
    (graph_jobs.graph_neighbors_by_edge, graph_jobs.NEIGHBORS_BY_EDGE_SQL),
    (graph_jobs.order_item_graph_job, graph_jobs.ORDER_ITEM_PAIRS_SQL),
])
def test_job_matches_duckdb_statement(spark, job, sql):
    root = data_root("sf0.001")
    assert_same(job(spark, root), duck(root), sql)


def test_links_between_patterns_get_new_ids(spark):
    root = data_root("sf0.001")
    new = graph_jobs.graph_link_patterns(spark, root)
    assert_same(new.select("src_id", "dst_id"), duck(root), graph_jobs.LINK_PATTERNS_SQL)
    ids = [r.edge_id for r in new.collect()]
    top = duck(root).execute("SELECT max(edge_id) FROM graph_edges").fetchone()[0]
    assert len(set(ids)) == len(ids) and all(i > top for i in ids)


def test_edge_properties_must_all_hold(spark):
    g = graph(spark, items(1, 2), [edge(1, 1, 2, count="1", kind="a"), edge(2, 2, 1, count="1"), edge(3, 1, 1)])
    item = ("Item", {})
    left = lambda props: {r.edge_id for r in G.delete_edges(g, item, item, "co_occurrence", props).edges.collect()}
    assert left({"count": "1", "kind": "a"}) == {2, 3}
    assert left({"count": "1"}) == {3}
    assert left({}) == set()


def test_shortest_path_is_the_smallest_of_the_shortest(spark):
    g = graph(spark, items(1, 2, 3, 4, 5, 6, 9),
              [edge(1, 1, 3), edge(2, 2, 1), edge(3, 4, 2), edge(4, 3, 4), edge(5, 4, 5), edge(6, 6, 6)])
    path = lambda a, b: [r.node_id for r in G.shortest_path(
        g, ("Item", {"item_id": a}), ("Item", {"item_id": b}), "co_occurrence", ["item_id"]).orderBy("pos").collect()]
    assert path("1", "5") == [1, 2, 4, 5]
    assert path("5", "1") == [5, 4, 2, 1]
    assert path("6", "6") == [6]
    assert path("1", "9") == path("1", "none") == path("none", "1") == []


def test_pagerank_solves_its_equation(spark):
    edges = [(0, 1), (0, 1), (0, 2), (1, 2), (2, 0), (2, 2), (4, 0)]  # 3 is alone, 5 only receives
    edges.append((1, 5))
    n = 6
    got = {r.node_id: r["rank"] for r in G.pagerank(graph(
        spark, items(*range(n)), [edge(i, a, b) for i, (a, b) in enumerate(edges)])).collect()}
    m = np.zeros((n, n))
    for a, b in edges:
        m[b, a] += 1 / sum(1 for x, _ in edges if x == a)
    m[:, [c for c in range(n) if m[:, c].sum() == 0]] = 1 / n
    want = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    assert np.allclose([got[i] for i in range(n)], want, rtol=1e-4)


def test_pagerank_settles_early_in_a_group_that_no_edge_leaves(spark, monkeypatch):
    """Every round stores its ranks once; without taking out the slow part this graph needs over 70 rounds."""
    stored, store = [], type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda self, *a: stored.append(1) or store(self, *a))
    ends = [(0, 1), (1, 0), *[(i, i + 1) for i in range(2, 11)], (11, 0)]
    ranks = G.pagerank(graph(spark, items(*range(12)), [edge(i, a, b) for i, (a, b) in enumerate(ends)])).collect()
    assert len(stored) < 45
    assert abs(sum(r["rank"] for r in ranks) - 1) < 1e-5


def test_more_order_lines_take_more_tasks(spark, scratch):
    """The memory of a task is bounded by its order lines, not by the table."""
    graph_jobs.order_item_graph_job(spark, data_root("sf0.001"), scratch, rows_per_task=200)
    written = [f for d, _, names in os.walk(os.path.join(scratch, "graph", "edges")) for f in names if f.endswith(".parquet")]
    assert len(written) > 20
