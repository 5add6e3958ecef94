"""Merkle proofs of small made-up tables against a plain, recursive tree."""

from __future__ import annotations

import hashlib

import pytest

from trendlake.llm import merkle_manifest as mm

FIELDS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id bigint, lang string, text string, received string, position string, path int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of a tree and each leaf's path of (left, right) siblings."""
    paths: list[list] = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for run in runs:
            for i in run:
                for of in below[i]:
                    paths[of].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        below = [[of for i in run for of in below[i]] for run in runs]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r[:3])))
    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {g: tree([leaf(*r[:3]) for r in order if r[1] == g]) for g in langs}
    root, upper = tree([trees[g][0] for g in langs])
    out = []
    for g, above in zip(langs, upper, strict=True):
        for r, path in zip([r for r in order if r[1] == g], trees[g][1], strict=True):
            node = leaf(r[0], r[1], r[3])
            for left, right in path + above:
                node = digest(left, node, right)
            proof = digest(*[left + right for left, right in path + above])
            out.append((r[0], leaf(*r[:3]), trees[g][0], root, proof, node, node == root))
    return out


@pytest.mark.parametrize("levels", [1, 3, 8])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(mm, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(mm, "BLOCK", 2**levels)
    # Trees of 70, 33, 5, 2 and 1 leaves, with null and repeated ids, null texts and equal rows.
    langs = ["en"] * 70 + [None] * 33 + ["zh"] * 5 + [""] * 2 + ["é"]
    rows = []
    for i, lang in enumerate(langs):
        text = None if i % 9 == 0 else f"é {i}" * (i % 4)
        rows.append((None if i % 31 == 30 else i - i % 17 // 16, lang, text, "changed" if i % 7 == 0 else text, "x", 1))
    rows += [rows[3], rows[3]]
    got = mm.audit(spark.createDataFrame(rows, SCHEMA).repartition(5), FIELDS, {"text": "received"}).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected(rows), key=repr)
    assert {r.verified for r in got} == {True, False}


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(7, None, "x", "x", "", 0)], SCHEMA)
    row = mm.audit(one, FIELDS, {"text": "received"}).first()
    assert row.leaf == row.subroot == row.root == row.folded_root == leaf(7, None, "x") and row.proof_sha256 == digest()
    assert mm.audit(one.limit(0), FIELDS, {"text": "received"}).count() == 0
