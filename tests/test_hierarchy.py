"""Hierarchy closure and roll-up against a brute-force walk of the parent links."""

from __future__ import annotations

from fincairn.operators.hierarchy import hierarchy_closure_from, rollup_over_tree


def brute_closure(edges):
    parent = dict(edges)
    out = {}
    for node in parent:
        path, cur, cycle = [node], node, False
        while parent.get(cur) is not None and parent[cur] in parent:
            cur = parent[cur]
            if cur in path:
                cycle = True
                break
            path.append(cur)
        out[node] = (None, None, None, True) if cycle else (path[-1], len(path) - 1, list(reversed(path)), False)
    return out


def test_closure_with_cycles_and_orphans(spark):
    # 1 root; 2,3 under 1; 4 under 3; 5 <-> 6 cycle; 7 under the cycle; 8 points at a missing parent
    edges = [(1, None), (2, 1), (3, 1), (4, 3), (5, 6), (6, 5), (7, 5), (8, 99)]
    df = spark.createDataFrame(edges, "id long, parent long")
    got = {r.id: (r.root, r.depth, r.path, r.cycle) for r in hierarchy_closure_from(df).collect()}
    assert got == brute_closure(edges)
    assert all(g[1] is None or g[1] == len(g[2]) - 1 for g in got.values())


def test_rollup_sums_descendants(spark):
    edges = [(1, None), (2, 1), (3, 2), (4, 1), (5, None)]
    closure = hierarchy_closure_from(spark.createDataFrame(edges, "id long, parent long"))
    own = spark.createDataFrame([(1, 1.0), (2, 10.0), (3, 100.0), (4, 1000.0), (5, 5.0)], "id long, own double")
    got = {r.id: r.rolled for r in rollup_over_tree(closure, own, "own").collect()}
    assert got == {1: 1111.0, 2: 110.0, 3: 100.0, 4: 1000.0, 5: 5.0}
