"""Merkle manifests against a tree built directly from all rows."""

import hashlib

from pyspark.sql import functions as F

from riskspark.llm import manifest as M


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(nodes):
    """(root, siblings of each node from the bottom up), by walking whole levels."""
    level, siblings = [(n, [i]) for i, n in enumerate(nodes)], ["" for _ in nodes]
    while len(level) > 1:
        above = []
        for i in range(0, len(level), 2):
            pair = level[i:i + 2]
            for mine, (_, members) in enumerate(pair):
                for m in members:
                    siblings[m] += "".join(n for other, (n, _) in enumerate(pair) if other != mine)
            above.append((digest(*(n for n, _ in pair)), [m for _, ms in pair for m in ms]))
        level = above
    return level[0][0], siblings


def expected(rows):
    """{leaf hash: (subroot, siblings)} and the root of (key, group, text) rows."""
    groups = sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    found, tops = [], []
    for group in groups:
        mine = sorted((k is not None, k or 0, digest(field(k), field(t))) for k, g, t in rows if g == group)
        top, siblings = tree([leaf for *_, leaf in mine])
        tops.append(top)
        found.append([(leaf, top, s) for (*_, leaf), s in zip(mine, siblings)])
    root, above = tree(tops)
    return root, sorted((leaf, top, s + a) for rows, a in zip(found, above) for leaf, top, s in rows)


def prove(spark, rows, claimed=None):
    table = spark.createDataFrame(rows, "id long, part string, text string").withColumn("grp", F.lit("other column"))
    return M.prove(table, "id", "part", M.row_digest(F.col("id"), F.col("text")), claimed)


def test_proofs_of_odd_rows_equal_a_plain_tree(spark):
    rows = [(5, "b", "x"), (-3, "b", None), (70_000, "b", "é" * 5000), (None, "b", ""), (1, None, "y"), (2, "ä", "y"),
            (9, "b", "one"), (9, "b", "two"), (9, "b", "two"), (None, None, None)]
    root, proofs = prove(spark, rows)
    got = proofs.collect()
    want_root, want = expected(rows)
    assert root == want_root
    assert sorted((r.leaf, r.subroot, r.siblings) for r in got) == want
    assert all(r.folded == root == M.fold(r.leaf, r.siblings, r.sides) for r in got)
    assert sorted((r.key is not None, r.key or 0) for r in got) == sorted((k is not None, k or 0) for k, _, _ in rows)


def test_groups_of_several_blocks_and_a_changed_row(spark):
    rows = [(7 * i, "large" if i % 9 else "small", str(i)) for i in range(2 * M.BLOCK + 1500)]
    changed = F.when(F.col("id") == 70, M.row_digest(F.col("id"), F.lit("changed")))
    root, proofs = prove(spark, rows, changed)
    got = proofs.collect()
    want_root, want = expected(rows)
    assert root == want_root
    assert sorted((r.leaf, r.subroot, r.siblings) for r in got) == want
    assert [r.key for r in got if r.folded != root] == [70]


def test_one_row_and_no_rows(spark):
    root, proofs = prove(spark, [(1, "a", "t")])
    row = proofs.first()
    assert row.leaf == row.subroot == row.folded == root and row.siblings == ""
    root, proofs = prove(spark, [])
    assert root is None and proofs.count() == 0
