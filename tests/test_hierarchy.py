"""Parent-chain walks checked against a plain walk up each chain, one object at a time."""

from __future__ import annotations

from fondspark.operators.hierarchy import hierarchy_paths, series_ancestor
from fondspark.sources.catalogue import Catalogue

SERIES, FILE = 501, 502


def walk_paths(parent: dict) -> dict:
    """id -> (depth, top_id, broken), following parents until a top, a missing parent or a repeat."""
    out = {}
    for start in parent:
        seen, node, depth = {start}, start, 0
        while True:
            p = parent[node]
            if p is None:
                out[start] = (depth, node, False)
                break
            if p not in parent:
                out[start] = (depth, node, True)
                break
            if p in seen:
                out[start] = (None, None, True)
                break
            seen.add(p)
            node, depth = p, depth + 1
    return out


def walk_series(parent: dict, is_series: dict, component: dict) -> dict:
    """id -> (series_id, series_component_id) of the nearest strict ancestor at series level."""
    out = {}
    for start in parent:
        seen, node, hit = {start}, parent[start], (None, None)
        while node is not None and node in parent and node not in seen:
            if is_series[node]:
                hit = (node, component[node])
                break
            seen.add(node)
            node = parent[node]
        out[start] = hit
    return out


def graph():
    """A made-up tree: a 40-long chain, a missing parent, a cycle with a subtree under it, a self-loop."""
    rows = [(1, None, SERIES, "S1")]
    rows += [(10 + i, (10 + i - 1) if i else 1, SERIES if i == 20 else FILE, f"c{i}") for i in range(40)]
    rows += [(100, 999, FILE, None), (101, 100, SERIES, ""), (102, 101, FILE, None)]
    rows += [(200, 201, SERIES, "cyc"), (201, 200, FILE, None), (202, 200, FILE, None), (203, 202, FILE, None)]
    rows += [(300, 300, FILE, None), (301, None, FILE, None)]
    return rows


def frames(spark, rows):
    ao = spark.createDataFrame(rows, "id bigint, parent_id bigint, level_id bigint, component_id string")
    enum = spark.createDataFrame([(SERIES, "series"), (FILE, "file")], "id bigint, value string")
    return ao, enum


def check_paths(df, parent):
    got = {r.id: (r.depth, r.top_id, r.broken) for r in df.collect()}
    assert got == walk_paths(parent)


def check_series(df, parent, is_series, component):
    got = {r.id: (r.series_id, r.series_component_id) for r in df.collect()}
    assert got == walk_series(parent, is_series, component)


def test_paths_on_built_tree(spark):
    rows = graph()
    ao, _ = frames(spark, rows)
    parent = {i: p for i, p, _, _ in rows}
    check_paths(hierarchy_paths(ao), parent)
    got = {r.id: r for r in hierarchy_paths(ao).collect()}
    assert got[49].depth == 40 and got[49].top_id == 1 and not got[49].broken
    assert got[102].broken and got[102].top_id == 100
    assert got[203].depth is None and got[203].broken


def test_series_on_built_tree(spark):
    rows = graph()
    ao, enum = frames(spark, rows)
    parent = {i: p for i, p, _, _ in rows}
    check_series(series_ancestor(ao, enum), parent, {i: lv == SERIES for i, _, lv, _ in rows},
                 {i: c for i, _, _, c in rows})
    got = {r.id: r for r in series_ancestor(ao, enum).collect()}
    assert got[49].series_id == 30 and got[30].series_id == 1 and got[1].series_id is None


def test_walks_on_catalogue(spark, tables_mid):
    cat = Catalogue(spark, tables_mid)
    rows = cat.archival_object.select("id", "parent_id", "level_id", "component_id").collect()
    parent = {r.id: r.parent_id for r in rows}
    check_paths(hierarchy_paths(cat.archival_object), parent)
    series_ids = {r.id for r in cat.enumeration_value.where("value = 'series'").select("id").collect()}
    check_series(series_ancestor(cat.archival_object, cat.enumeration_value), parent,
                 {r.id: r.level_id in series_ids for r in rows}, {r.id: r.component_id for r in rows})
