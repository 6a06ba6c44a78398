"""Physical-plan properties: pushed filters, pruned columns, no cross products, JVM-only paths."""

import contextlib
import io

import pytest

from tessera.operators import corpus as C
from tessera.plans import graph_jobs, keyed_jobs, people_jobs, text_jobs
from tessera.sources.tables import read_table
from tessera.streaming.sources import socket_lines
from tests.oracle import data_root


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.001")


def test_point_get_pushes_key_filter(spark, root):
    p = plan(keyed_jobs.kv_get(spark, root))
    assert "EqualTo(row_key,user7)" in p and "EqualTo(family,cf1)" in p and "EqualTo(qualifier,a)" in p


def test_range_scan_reads_key_sorted_table_with_pushed_bounds(spark, root, scratch):
    df = keyed_jobs.keyed_bulk_put_scan_job(spark, root, out=scratch)
    p = plan(df)
    assert "GreaterThanOrEqual(row_key,a)" in p and "LessThan(row_key,z)" in p and "EqualTo(family,cf1)" in p


def test_filter_and_projection_reach_scan(spark, root):
    p = plan(people_jobs.people_adults(spark, root))
    assert "GreaterThan(age,20)" in p
    p = plan(C.word_count(C.current_corpus(read_table(spark, root, "text_lines"))))
    assert "ReadSchema: struct<file_path:string,file_mtime:timestamp>" in p


@pytest.mark.parametrize("job", [text_jobs.word_count_job, text_jobs.line_word_pairs_job,
                                 keyed_jobs.kv_range_export, graph_jobs.graph_top_neighbors,
                                 graph_jobs.graph_link_nodes, graph_jobs.graph_degrees])
def test_no_cartesian_products_or_python(spark, root, job):
    p = plan(job(spark, root))
    assert "CartesianProduct" not in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_word_pairs_are_counted_where_they_arise(spark, root):
    """Lines are shuffled, their pairs aren't: no exchange lies between the pairs and their counts."""
    p = plan(C.line_word_pairs(C.current_corpus(read_table(spark, root, "text_lines"))))
    above = p[p.index("HashAggregate"):p.index("Exchange")]
    assert above.count("Generate") == 2


def test_word_count_combines_before_shuffle(spark, root):
    p = plan(C.word_count(C.current_corpus(read_table(spark, root, "text_lines"))))
    assert "partial_count" in p


def test_socket_source_schema(spark):
    df = socket_lines(spark, "localhost", 9999)
    assert df.isStreaming
    assert [f.name for f in df.schema] == ["value", "timestamp"]
