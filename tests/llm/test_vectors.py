"""Linked embeddings and components against all pairs of small rows."""

import numpy as np

from myoflow.llm.components import connected_components
from myoflow.llm.vectors import link_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def grouped(nodes, pairs):
    group = {n: n for n in nodes}
    while any(group[a] != group[b] for a, b in pairs):
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 24))
    rows = [(i, (centres[i % 12] + 0.25 * rng.normal(size=24)).astype("f4").tolist(), i % 3) for i in range(240)]
    rows += [(240 + i, rows[i][1], rows[i][2]) for i in range(30)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] * 24, [None] * 24, [1.0, 2.0], [2.0, 4.0]]
    rows += [(300 + i, e, 1) for i, e in enumerate(odd)] + [(320, rows[0][1], None)]
    usable = [(i, np.array(e, float), k) for i, e, k in rows if k is not None and e and None not in e and np.isfinite(e).all() and any(e)]
    cosine = lambda x, y: x @ y / np.sqrt((x @ x) * (y @ y))
    pairs = [(i, j) for i, x, k in usable for j, y, m in usable if i < j and k == m and len(x) == len(y) and cosine(x, y) >= 0.93]
    group = grouped([r[0] for r in rows], pairs)
    for tile in (4096, 16):
        got = link_vectors(spark.createDataFrame(rows, SCHEMA), tile=tile).collect()
        assert len(got) == len(rows)
        for row in got:
            assert row["n_links"] == sum(row["id"] in p for p in pairs) and row["component_id"] == group[row["id"]]


def test_no_vectors(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (200, 150)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == grouped({n for p in chain for n in p}, chain)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
