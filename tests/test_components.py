"""Connected components and hop distances against brute-force answers."""

import random

from tessera.operators import graph as G
from tessera.operators.graph import Graph
from tessera.sources.cluster_store import current_clusters, growth_report, link_groups


def _union_find(vertices, links):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    return {v: min(members) for members in groups.values() for v in members}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    vertices = list(range(1, 120))
    links = [(rnd.choice(vertices), rnd.choice(vertices)) for _ in range(90)]
    links += [(i, i + 1) for i in range(200, 230)]  # a long chain
    vertices += list(range(200, 231))
    v = spark.createDataFrame([(x,) for x in vertices], "id long")
    e = spark.createDataFrame(links, "a long, b long")
    got = {r.id: r.component for r in G.connected_components(v, e).collect()}
    assert got == _union_find(vertices, links)


def test_hop_distance_bfs(spark):
    nodes = spark.createDataFrame([(i, "N", {}) for i in range(8)], G.NODE_SCHEMA)
    edges = spark.createDataFrame([(0, 0, 1, "r", {}), (1, 2, 1, "r", {}), (2, 2, 3, "r", {}),
                                   (3, 3, 4, "r", {}), (4, 5, 5, "r", {}), (5, 0, 0, "r", {})], G.EDGE_SCHEMA)
    got = {r.node_id: r.hops for r in G.hop_distance(Graph(nodes, edges), 0, 3).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 3}
    assert G.hop_distance(Graph(nodes, edges), 42, 3).count() == 0


def test_triangles_with_a_hub(spark):
    draw = random.Random(9)
    links = {(0, i) for i in range(1, 60)} | {(draw.randint(1, 59), draw.randint(1, 59)) for _ in range(150)}
    near = {(a, b) for a, b in links if a != b} | {(b, a) for a, b in links if a != b}
    want = [(a, b, c) for a in range(60) for b in range(a + 1, 60) if (a, b) in near for c in range(b + 1, 60) if (a, c) in near and (b, c) in near]
    rows = spark.createDataFrame([*links, *[(b, a) for a, b in list(links)[:20]]], "a long, b long")
    assert sorted(map(tuple, G.triangles(rows).collect())) == want


def _growth(batches):
    """Per batch: items, clusters, largest cluster and relabelled items, by a full run over all links so far."""
    links, labels, report = [], {}, []
    for groups in batches:
        links += [(items[0], i) for items in groups for i in items]
        now = _union_find({i for link in links for i in link}, links)
        sizes = [list(now.values()).count(c) for c in set(now.values())]
        report.append((len(now), len(sizes), max(sizes), sum(now[i] != c for i, c in labels.items())))
        labels = now
    return labels, report


def test_clusters_follow_new_links(spark, scratch):
    draw = random.Random(4)
    batches = [[[draw.randint(1, 150) for _ in range(draw.choice([1, 2, 2, 3]))] for _ in range(25)] for _ in range(4)]
    batches.insert(2, [[3], [3, 3]])
    batches.append(batches[0])  # brings nothing new
    for n, groups in enumerate(batches):
        rows = spark.createDataFrame([(g, i) for g, items in enumerate(groups) for i in items * 2], "group_id long, id long")
        for _ in range(1 + n % 2):  # a batch that is applied again changes nothing
            link_groups(rows, scratch, n)
    labels, report = _growth(batches)
    assert {r.id: r.label for r in current_clusters(spark, scratch).collect()} == labels
    assert [tuple(r)[1:] for r in growth_report(spark, scratch).orderBy("batch_id").collect()] == report


def test_duplicate_nodes_merge_once(spark):
    nodes = spark.createDataFrame([(1, "A", {"x": "1", "y": None}), (2, "A", {"y": None, "x": "1"}), (3, "B", {"x": "1", "y": None}),
                                   (4, "A", {}), (5, "A", {}), (6, "A", {"x": "1"}), (7, "A", {"x": "1", "y": None})], G.NODE_SCHEMA)
    edges = spark.createDataFrame([(0, 2, 7, "r", {"n": "1"}), (1, 7, 3, "r", {}), (2, 4, 5, "r", {}), (3, 2, 3, "r", {})], G.EDGE_SCHEMA)
    merged, gone = G.merge_duplicates(Graph(nodes, edges))
    assert sorted(map(tuple, gone.collect())) == [(2, 1), (7, 1)]
    assert sorted(r.node_id for r in merged.nodes.collect()) == [1, 3, 4, 5, 6]
    assert sorted(tuple(r)[:3] for r in merged.edges.collect()) == [(0, 1, 1), (1, 1, 3), (2, 4, 5), (3, 1, 3)]
    assert G.merge_duplicates(merged)[1].isEmpty()


def test_labels_are_not_broadcast(spark, capsys):
    links = spark.createDataFrame([(1, 2), (2, 3), (7, 8)], "a long, b long").checkpoint()
    found = G.connected_components(spark.range(1, 10), links)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (8, 7), (9, 9)]
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
