"""Small hand-built inputs with known answers for each data family."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators.documents import infer_mapping
from tessera.functions.times import format_ts
from tessera.operators import corpus as C
from tessera.operators import documents as D
from tessera.operators import graph as G
from tessera.operators import keyed as K
from tessera.plans.graph_jobs import load_edge_list
from tessera.plans.time_jobs import parse_timestamps

PEOPLE = [("anlen", 15, False), ("sun", 16, True), ("andy", 17, False),
          ("tony", 18, True), ("robin", 23, True), ("mack", 26, True)]


def test_people_queries(spark):
    p = spark.createDataFrame(PEOPLE, "name string, age int, is_man boolean")
    assert sorted(r.name for r in p.where(F.col("age") > 20).collect()) == ["mack", "robin"]
    counts = {r.is_man: r["count"] for r in p.groupBy("is_man").count().collect()}
    assert counts == {True: 4, False: 2}
    p.createOrReplaceTempView("people_golden")
    avg = spark.sql("SELECT avg(age) AS a FROM people_golden").first().a
    assert avg == pytest.approx(115 / 6)


MARKDOWN = ["# Title", "", "## Hadoop", "## Spark", "## Hbase", "## ElasticSearch", "## Flink", "## Neo4j"]


def _lines(spark, lines):
    return spark.createDataFrame([("f", i, s) for i, s in enumerate(lines)], "file_path string, line_no long, line string")


def test_headings_and_longest_line(spark):
    lines = _lines(spark, MARKDOWN)
    heads = C.headings(lines).collect()
    assert len(heads) == 7
    assert sum(r.pre == "##" for r in heads) == 6
    assert C.longest_line(lines).collect()[0].asDict() == {"line": "## ElasticSearch", "n": 16}


def test_heading_edge_cases(spark):
    lines = _lines(spark, ["## Spark", "# two words", "#", "##  x", "#x y", " # no", "#   "])
    got = {r.line: (r.pre, r.value) for r in C.headings(lines).collect()}
    assert got == {"## Spark": ("##", "Spark"), "# two words": ("#", "two"), "#": ("#", None),
                   "##  x": ("##", ""), "#x y": ("#x", "y"), "#   ": ("#", None)}


def test_longest_line_empty_input(spark):
    assert C.longest_line(_lines(spark, [])).count() == 0


def test_current_corpus_keeps_latest_version_once(spark):
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    rows = [("a.md", t0, 0, "old\r"), ("a.md", t1, 0, "new\r"), ("a.md", t1, 1, "x"),
            ("a.md", t1, 1, "x"), ("b.md", t0, 0, "")]
    df = spark.createDataFrame(rows, "file_path string, file_mtime timestamp, line_no long, line string")
    got = sorted(tuple(r) for r in C.current_corpus(df).collect())
    assert got == [("a.md", 0, "new"), ("a.md", 1, "x"), ("b.md", 0, "")]
    counts = {r.word: r.n for r in C.word_count(C.current_corpus(df)).collect()}
    assert counts == {"new": 1, "x": 1, "": 1}


CELLS = [("row3", "cf1", "a", "中文", 1), ("row4", "cf1", "a", "但d地", 2), ("row5", "cf1", "a", "de123", 3),
         ("row6", "cf1", "a", "dou", 4), ("row5", "cf1", "a", "de124", 5), ("row10", "cf1", "b", "x", 6),
         ("z", "cf2", "a", "zz", 7)]


def test_keyed_store(spark):
    puts = spark.createDataFrame(CELLS, "row_key string, family string, qualifier string, value string, seq long")
    cells = K.compact(puts)
    assert K.get(cells, "row5").collect()[0].value == "de124"
    assert K.get(cells, "row1").collect()[0].value is None
    reqs = spark.createDataFrame([(0, "row1"), (1, "row2"), (2, "row3"), (3, "row3")], "pos int, row_key string")
    got = sorted((r.pos, r.value) for r in K.multi_get(cells, reqs).collect())
    assert got == [(0, None), (1, None), (2, "中文"), (3, "中文")]
    ranges = spark.createDataFrame([(1, "a", "z", "cf1"), (2, "row3", "row5", None), (3, "z", "a", None),
                                    (4, None, None, "cf2")],
                                   "scan_id long, start_key string, stop_key string, family string")
    rows = K.row_families(cells)
    scanned = sorted((r.scan_id, r.row_key, r.value) for r in K.scan_ranges(rows, ranges).collect())
    assert scanned == [(1, "row10", None), (1, "row3", "中文"), (1, "row4", "但d地"), (1, "row5", "de124"),
                       (1, "row6", "dou"), (2, "row3", "中文"), (2, "row4", "但d地"), (4, "z", None)]
    export = {(r.scan_id, r.pos): (r.row_key, r.value_text) for r in K.export_ranges(rows, ranges).collect()}
    assert export[(2, 0)] == ("row3", "\\xE4\\xB8\\xAD\\xE6\\x96\\x87")
    assert export[(1, 0)] == ("row10", "null")


def test_keyed_changes_and_idempotent_upsert(spark):
    puts = spark.createDataFrame(CELLS, "row_key string, family string, qualifier string, value string, seq long")
    changes = {r.seq: (r.prev_value, r.changed) for r in K.put_changes(puts, slice_width=2).collect()}
    assert changes[5] == ("de123", True)
    assert changes[3] == (None, True)
    once = K.upsert(K.compact(puts), puts)
    twice = K.upsert(once, puts)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


# Eleven documents like a bulk-load example, plus deliberately malformed bodies made up for this test.
def _docs(spark):
    bodies = ['{"name":"n","age":20,"isMan":true,"birthday":"1999-12-09"}']
    bodies += ['{"name":"n","age":%d,"isMan":%s,"birthday":"1999-12-09"}' % (a, "true" if a % 2 else "false")
               for a in range(21, 31)]
    rows = [(i, "idx", None, b) for i, b in enumerate(bodies)]
    bad = ['{"name":"n","age":"n/a"}', '{"name":"n","age":3', '', None, '{"name":5}', '{"isMan":"yes"}',
           '{"birthday":"1987-02-30"}', '{"age":"+42","birthday":"1987-02-03"}', '{"a":1} x', '{"age":30.5}',
           '{"age":30.0}']
    rows += [(100 + i, "idx", None, b) for i, b in enumerate(bad)]
    return spark.createDataFrame(rows, "seq long, index_name string, doc_id string, body string")


def test_documents(spark):
    parsed = D.parse_submissions(_docs(spark))
    reasons = {r.seq: r.reason for r in parsed.collect()}
    assert [reasons[i] for i in range(11)] == [None] * 11
    assert [reasons[100 + i] for i in range(11)] == ["bad_age", "malformed", "malformed", "malformed",
                                                      "bad_name", "bad_is_man", "bad_birthday", None,
                                                      "malformed", "bad_age", None]
    stored = D.stored_documents(parsed.where(F.col("reason").isNull()).withColumn("load", F.lit(1)))
    good = stored.where(F.col("seq") < 100)
    assert good.count() == 11
    assert good.where(F.col("is_man")).count() == 6
    assert good.agg(F.avg("age")).first()[0] == 25
    ages = {r.seq: r.age for r in stored.where(F.col("seq") >= 100).collect()}
    assert ages == {107: 42, 110: 30}


def test_document_mapping(spark):
    subs = spark.createDataFrame(
        [(1, "i", '{"name":"a","x":null,"y":[null,2],"z":"2020-01-02T03:04:05Z"}'),
         (2, "i", '{"x":1.5,"y":"s","w":{"k":1}}'), (3, "i", '{"x":2}')],
        "seq long, index_name string, body string")
    got = {r.field: (r.type, r.first_seq) for r in D.infer_mapping(subs).collect()}
    assert got == {"name": ("string", None), "x": ("double", 2), "y": ("long", 1), "z": ("date", 1),
                   "w": ("object", 2)}


def test_time_parsing(spark):
    rows = [(1, "1999-02-03", "yyyy-MM-dd"), (2, "1999-2-3", "yyyy-MM-dd"), (3, "1999-12-09 junk", "yyyy-MM-dd"),
            (4, "1999-02-30", "yyyy-MM-dd"), (5, "31/12/1999 23:59", "dd/MM/yyyy HH:mm"),
            (6, "1999-01-01 24:00:00", "yyyy-MM-dd HH:mm:ss"), (7, " 19990203", "yyyyMMdd"), (8, None, "yyyyMMdd")]
    df = spark.createDataFrame(rows, "rec_id long, raw string, pattern string")
    got = {r.rec_id: r.ts for r in parse_timestamps(df).collect()}
    assert got[1] == dt.datetime(1999, 2, 3)
    assert got[5] == dt.datetime(1999, 12, 31, 23, 59)
    assert all(got[i] is None for i in (2, 3, 4, 6, 7, 8))


def test_item_graph_scenario(spark):
    pairs = spark.createDataFrame([(1, 2, 4), (1, 3, 5), (1, 4, 6), (3, 4, 8), (3, 5, 9)],
                                  "src_item long, dst_item long, weight long")
    g = load_edge_list(pairs)
    assert g.nodes.count() == 5 and g.edges.count() == 5
    ids = sorted(r.item_id for r in G.nodes_by_label(g, "Item", ["item_id"]).collect())
    assert ids == ["1", "2", "3", "4", "5"]
    assert G.find_nodes(g, "Item", {"item_id": "2"}, ["item_id"]).count() == 1
    for a, b in (("1", "2"), ("2", "1")):
        g2 = G.delete_edges(g, ("Item", {"item_id": a}), ("Item", {"item_id": b}), "co_occurrence")
        assert g2.nodes.count() == 5 and g2.edges.count() == 4
    near = G.neighbors(g2, ("Item", {"item_id": "3"}), "co_occurrence", "Item", ["item_id"], ["count"])
    assert sorted((r.neighbor_item_id, r["count"]) for r in near.collect()) == [("1", "5"), ("4", "8"), ("5", "9")]
    report, _ = G.delete_nodes(g2, "Item", {"item_id": "2"})
    assert report.first().asDict() == {"matched": 1, "deleted": 1, "ok": True}
    report, _ = G.delete_nodes(g2, "Item", {"item_id": "3"})
    assert report.first().asDict() == {"matched": 1, "deleted": 0, "ok": False}


def test_graph_changes_leave_no_dangling_edges(spark):
    pairs = spark.createDataFrame([(1, 2, 4), (1, 2, None), (2, 2, 1), (7, 8, 3)],
                                  "src_item long, dst_item long, weight long")
    g = load_edge_list(pairs)
    g, created = G.merge_nodes(g, spark.createDataFrame([("9",), ("1",), ("9",)], "item_id string"),
                               "Item", "item_id")
    assert [r.item_id for r in created.collect()] == ["9"]
    g, _ = G.merge_nodes(g, spark.createDataFrame([("9",)], "item_id string"), "Item", "item_id")
    assert g.nodes.where(F.col("props")["item_id"] == "9").count() == 1
    ends = g.edges.select(F.col("src_id").alias("node_id")).union(g.edges.select("dst_id"))
    assert ends.join(g.nodes, "node_id", "left_anti").count() == 0
    deg = {r.node_id: (r.out_degree, r.in_degree) for r in G.degrees(g).collect()}
    assert deg[2] == (1, 3)


def test_graph_quotes_and_missing_endpoints(spark):
    nodes = spark.createDataFrame([(1, "Item", {"item_id": "1", "name": 'say "hi"'}), (2, "Item", {"item_id": "2"}),
                                   (3, "Item", {"item_id": "2"})], G.NODE_SCHEMA)
    g = G.Graph(nodes, spark.createDataFrame([], G.EDGE_SCHEMA))
    assert [r.node_id for r in G.find_nodes(g, "Item", {"name": 'say "hi"'}, ["item_id"]).collect()] == [1]
    pairs = spark.createDataFrame([(1, 2, 7), (1, 9, 1)], "src_item long, dst_item long, weight long")
    g2, new = G.link(g, pairs, F.col("src_item").cast("string"), F.col("dst_item").cast("string"), "Item",
                     "item_id", "co_occurrence", G.string_props(count=F.col("weight")), ["src_item", "dst_item"])
    # item 9 has no node: no edge; item 2 has two equal nodes: two edges
    assert sorted((r.src_id, r.dst_id) for r in new.collect()) == [(1, 2), (1, 3)]
    assert g2.edges.select("edge_id").distinct().count() == 2


def test_people_report_with_no_ages(spark, scratch):
    import os
    from tessera.plans.people_jobs import people_report_job
    rows = [(1, "a", None, True), (2, None, None, None)]
    spark.createDataFrame(rows, "person_id long, name string, age int, is_man boolean").write.parquet(
        os.path.join(scratch, "people.parquet"))
    got = people_report_job(spark, scratch, out=os.path.join(scratch, "out"), show=False).collect()
    assert [r.avg_age for r in got] == [None]


def test_malformed_and_inexact_documents(spark):
    bodies = ['{"name":"a"}] junk', '{"name":"a"}],[{', '{"name":"a"}} junk', '{"name":"a"},"b":{}', '{"age":30.0000001}',
              '{"age":"42\\n"}', '{"age":30.0}', '{"age":3e1}', ' {"age":"+42"} ']
    rows = [(i, "c", None, b) for i, b in enumerate(bodies)]
    subs = spark.createDataFrame(rows, "seq long, index_name string, doc_id string, body string")
    got = {r["seq"]: (r["reason"], r["age"]) for r in D.parse_submissions(subs).collect()}
    assert [got[i][0] for i in range(6)] == ["malformed"] * 4 + ["bad_age"] * 2
    assert [got[i] for i in range(6, 9)] == [(None, 30), (None, 30), (None, 42)]


def test_mapping_of_arrays(spark):
    rows = [(1, "c", None, '{"a":[2.0],"b":[[1]],"c":[null,"x"],"d":[],"e":2.0,"f":"1987-02-03\\n","g":[null,7]}')]
    subs = spark.createDataFrame(rows, "seq long, index_name string, doc_id string, body string")
    got = {r["field"]: r["type"] for r in D.infer_mapping(subs).collect()}
    assert got == {"a": "double", "b": "long", "c": "string", "e": "double", "f": "string", "g": "long"}


def test_times_are_utc_in_any_session(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    texts = spark.createDataFrame([("2026-03-08 02:30:00", "yyyy-MM-dd HH:mm:ss"), ("20260701", "yyyyMMdd"), ("20260701\n", "yyyyMMdd")],
                                  "raw string, pattern string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = (parse_timestamps(texts).withColumn("back", format_ts("ts", "yyyy-MM-dd HH:mm:ss.SSS"))
                .selectExpr("unix_seconds(ts)", "back").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [tuple(r) for r in rows] == [(1772937000, "2026-03-08 02:30:00.000"), (1782864000, "2026-07-01 00:00:00.000"), (None, None)]


def test_mapping_follows_arrays_of_any_depth(spark):
    rows = [(1, "c", None, '{"a": [[[[[[null, 7]]]]]], "b": [], "d": [null, ["2024-01-02"]]}'), (2, "c", None, '{"a": "x", "b": 1.5, "d": 1}')]
    subs = spark.createDataFrame(rows, "seq long, index_name string, doc_id string, body string")
    assert {r["field"]: (r["type"], r["first_seq"]) for r in infer_mapping(subs).collect()} == {"a": ("long", 1), "b": ("double", 2), "d": ("date", 1)}


def test_link_reserves_edge_ids_per_row(spark):
    nodes = spark.createDataFrame([(i, "Item", {"item_id": str(i % 2)}) for i in range(6)] + [(6, "Item", {})], G.NODE_SCHEMA)
    edges = spark.createDataFrame([(40, 0, 1, "x", {})], G.EDGE_SCHEMA)
    pairs = spark.createDataFrame([("0", "1", 7), ("0", "1", 8), ("1", "1", 9), (None, "1", 5)], "a string, b string, weight long")
    _, new = G.link(G.Graph(nodes, edges), pairs, F.col("a"), F.col("b"), "Item", "item_id", "near", G.string_props(w=F.col("weight")), ["a", "b"])
    rows = sorted((r.edge_id, r.props["w"], r.src_id, r.dst_id) for r in new.collect())
    assert [r[0] for r in rows] == [*range(41, 68)]
    for i in range(0, 27, 9):  # each row's nine edges follow each other, in the order of their nodes
        assert len({r[1] for r in rows[i:i + 9]}) == 1 and [r[2:] for r in rows[i:i + 9]] == sorted(r[2:] for r in rows[i:i + 9])
