"""Repeated passages across documents, found with a sparse suffix array.

Only suffixes at anchors are kept, about one in twenty words; equal passages have equal
anchors. The kept suffixes are sorted by their words across the cluster, each is compared with
its nearest neighbours from other documents, and each match is extended to the left and right. A second array sorted by the words
before the anchor finds matches whose longer part lies there. Matches of one document that
touch are one passage.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm.columns import stored
from trendlake.llm.word_windows import ANCHOR_WORDS, keyed_texts, shared_anchors, word_hashes
from trendlake.sources.lake import read_table

PASSAGE_WORDS = 50
_SUFFIX = ["doc_id", "version", "at", "words", "before", "after"]


def _suffixes(texts: DataFrame, passage: int) -> DataFrame:
    """Suffixes at shared anchors: the anchor's hash and the words around it, as 4-byte hashes.

    ``before`` runs backwards from the anchor; both sides hold as many words as a passage has
    besides its anchor, which also reaches the next anchor of the same passage.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()
    reach = passage - ANCHOR_WORDS + 1

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, version, text, places in batch.itertuples(index=False):
                hashes = word_hashes(text)
                short = (hashes >> np.uint64(32)).astype(">u4")
                for at in places:
                    end = at + ANCHOR_WORDS
                    rows.append(
                        (
                            doc_id,
                            version,
                            at,
                            short[at:end].tobytes(),
                            short[max(0, at - reach) : at][::-1].tobytes(),
                            short[end : end + reach].tobytes(),
                        )
                    )
                if len(rows) >= 5000:
                    yield pd.DataFrame(rows, columns=_SUFFIX)
                    rows = []
            yield pd.DataFrame(rows, columns=_SUFFIX)

    chosen = texts.join(shared_anchors(texts, passage), ["doc_id", "version"]).select("doc_id", "version", "text", "anchors")
    return stored(
        chosen.mapInPandas(cut, f"doc_id {kind}, version bigint, at int, words binary, before binary, after binary"), "suffixes"
    )


def _common(a: bytes, b: bytes) -> int:
    """How many leading words two word strings share."""
    if a == b:
        return len(a) // 4
    n = min(len(a), len(b)) // 4
    x, y = np.frombuffer(a, np.uint32, n), np.frombuffer(b, np.uint32, n)
    differ = np.flatnonzero(x != y)
    return int(differ[0]) if len(differ) else n


def _matches(one: tuple, two: tuple, passage: int) -> list[tuple]:
    """The match of two suffixes, once for either document, if it is long enough."""
    if one[0] == two[0] or one[3] != two[3]:
        return []
    left, right = _common(one[4], two[4]), _common(one[5], two[5])
    if left + ANCHOR_WORDS + right < passage:
        return []
    size = left + ANCHOR_WORDS + right
    return [(a[0], a[1], a[2] - left, size, b[0]) for a, b in ((one, two), (two, one))]


def _edge_neighbours(edges: dict[int, list[tuple]], order: Iterable[int]) -> dict[int, list[tuple]]:
    """For each partition, the nearest suffixes of two documents in those that come before it."""
    near: list[tuple] = []
    found = {}
    for part in order:
        found[part] = near
        own = edges[part]
        near = [*own, *(r for r in near if r[0] != own[0][0])][:2]
    return found


def _neighbour_matches(suffixes: DataFrame, order: list[str], passage: int) -> DataFrame:
    """Matches of the suffixes sorted by ``order`` with their nearest of other documents.

    A document's own copies can lie side by side, so each suffix is compared with the nearest one
    before and after it that belongs to another document.
    """
    kind = suffixes.schema["doc_id"].dataType.simpleString()
    match = ["doc_id", "version", "start", "n_words", "other_id"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # ``run`` holds the newest suffixes of one document that still lack a later neighbour,
        # ``head`` the partition's first ones, which lack an earlier neighbour.
        first = first_other = last = other = None
        run: list[tuple] = []
        head: list[tuple] = []
        for batch in batches:
            found = []
            for row in batch[_SUFFIX].itertuples(index=False, name=None):
                if last is None:
                    first = row
                elif row[0] != last[0]:
                    for one in run:
                        found += _matches(one, row, passage)
                    first_other = first_other or row
                    other, run = last, []
                elif other is not None:
                    found += _matches(other, row, passage)
                if run and run[-1][3] != row[3]:
                    run = []
                if first_other is None and row[3] == first[3]:
                    head.append(row)
                run.append(row)
                last = row
            yield pd.DataFrame(found, columns=match).assign(part=None, side=None, edge=None)
        if last is not None:
            part = TaskContext.get().partitionId()
            sides = {"first": [first, first_other], "last": [last, other], "head": head, "tail": run}
            rows = [(part, side, dict(zip(_SUFFIX, r, strict=True))) for side, some in sides.items() for r in some if r]
            yield pd.DataFrame(rows, columns=["part", "side", "edge"]).reindex(columns=[*match, "part", "side", "edge"])

    keys = ["words", *order, "doc_id", "version", "at"]
    ranged = suffixes.repartitionByRange(*keys).sortWithinPartitions(*keys)
    edge = f"struct<doc_id:{kind},version:bigint,at:int,words:binary,before:binary,after:binary>"
    schema = f"doc_id {kind}, version bigint, start int, n_words int, other_id {kind}"
    found = stored(ranged.mapInPandas(compare, f"{schema}, part int, side string, edge {edge}"), "neighbour-matches")

    # Neighbours in different partitions: at most four rows per partition are gathered here.
    sides: dict[str, dict[int, list[tuple]]] = {"first": {}, "last": {}}
    for r in found.filter("side in ('first', 'last')").select("part", "side", "edge").collect():
        row = tuple(bytes(v) if isinstance(v, bytearray) else v for v in r["edge"])
        sides[r["side"]].setdefault(r["part"], []).append(row)
    for part, rows in sides["first"].items():
        rows.sort(key=lambda r: [r[_SUFFIX.index(k)] for k in keys])
        sides["last"][part].sort(key=lambda r: [r[_SUFFIX.index(k)] for k in keys], reverse=True)
    near = {
        "head": _edge_neighbours(sides["last"], sorted(sides["last"])),
        "tail": _edge_neighbours(sides["first"], sorted(sides["first"], reverse=True)),
    }

    def across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = []
            for part, side, *row in batch.itertuples(index=False, name=None):
                other = next((r for r in near[side][part] if r[0] != row[0]), None)
                if other:
                    made += _matches(tuple(row), other, passage)
            yield pd.DataFrame(made, columns=match)

    loose = found.filter("side in ('head', 'tail')").select("part", "side", "edge.*")
    return found.filter("side is null").select(*match).union(loose.mapInPandas(across, schema))


def repeated_passages(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text", passage: int = PASSAGE_WORDS
) -> DataFrame:
    """``doc_id, n_repeated, passages`` for documents that share a passage with another one.

    ``passages`` lists, in order, the first word, the number of words and the smallest matched
    document of each passage of at least ``passage`` words; words count from 0. Rows that share
    an id are never compared with each other; documents with a null id and null or short texts
    have no passages.
    """
    suffixes = _suffixes(keyed_texts(documents, id_column, text), passage)
    found = _neighbour_matches(suffixes, ["after", "before"], passage).union(
        _neighbour_matches(suffixes, ["before", "after"], passage)
    )
    spans = (
        found.groupBy("doc_id", "version", "start", "n_words")
        .agg(F.min("other_id").alias("other_id"))
        .groupBy("doc_id", "version")
        .agg(F.sort_array(F.collect_list(F.struct("start", "n_words", "other_id"))).alias("spans"))
    )

    def join(so_far, span):
        """Add a span to a list of passages in reverse order, merging it into the newest."""
        newest = F.get(so_far, F.lit(0))
        end = newest["start"] + newest["n_words"]
        merged = F.struct(
            newest["start"].alias("start"),
            (F.greatest(end, span["start"] + span["n_words"]) - newest["start"]).alias("n_words"),
            F.least(newest["other_id"], span["other_id"]).alias("other_id"),
        )
        rest = F.slice(so_far, F.lit(2), F.greatest(F.size(so_far) - 1, F.lit(0)))
        touches = (F.size(so_far) > 0) & (span["start"] <= end)
        return F.when(touches, F.concat(F.array(merged), rest)).otherwise(F.concat(F.array(span), so_far))

    kind = suffixes.schema["doc_id"].dataType.simpleString()
    empty = F.array().cast(f"array<struct<start:int,n_words:int,other_id:{kind}>>")
    merged = spans.select("doc_id", F.reverse(F.aggregate("spans", empty, join)).alias("passages"))
    total = F.aggregate("passages", F.lit(0).cast("bigint"), lambda a, p: a + p["n_words"])
    return merged.select("doc_id", total.alias("n_repeated"), "passages")


def passages_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Passages that stored documents share with each other."""
    return repeated_passages(read_table(spark, root, "documents"))
