"""SimHash near-duplicates: 64-bit text fingerprints, linked at a small Hamming distance.

Linking is a self-join of binary tries. The 64 bits are cut into blocks; two fingerprints
within ``max_bits`` differ in at most that many blocks, so at least two blocks are equal when
there are ``max_bits + 2`` of them. For each pair of blocks the fingerprints are stored with
those bits in front, and only subtries below an equal front are joined: node pairs are walked
down together, their differing bits add up, and a pair ends once it has more than
``max_bits``. Equal fingerprints are joined only once, through one representative.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm.columns import free_name, stored
from trendlake.llm.components import connected_components
from trendlake.sources.lake import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints that share a front are joined in one task up to this number, and beyond it in
#: one task for each pair of next-deeper trie nodes.
TASK_FINGERPRINTS = 20_000
SPLIT_BITS = 4
_ROWS_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 17


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles; 0 for a text without words.

    ASCII letters are lower-cased; words are split at ASCII white space; repeated shingles
    count each time; a text shorter than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, len(words) - size + 1
    )
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _ROWS_AT_ONCE):
        some = hashes[at : at + _ROWS_AT_ONCE].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def with_fingerprint(documents: DataFrame, text: str, into: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the fingerprint of a text column as a signed 64-bit integer."""

    @F.pandas_udf("bigint")
    def signed(texts: pd.Series) -> pd.Series:
        made = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(made.view(np.int64))

    return documents.withColumn(into, signed(F.col(text)))


def _fronts(max_bits: int) -> list[list[int]]:
    """Orders of the 64 bits (0 is the highest) that bring each pair of blocks to the front."""
    blocks = np.array_split(np.arange(64), max_bits + 2)
    orders = []
    for pair in combinations(range(len(blocks)), 2):
        rest = [b for i, b in enumerate(blocks) if i not in pair]
        orders.append(np.concatenate([blocks[pair[0]], blocks[pair[1]], *rest]).tolist())
    return orders


def _front_width(max_bits: int, order: int) -> int:
    blocks = np.array_split(np.arange(64), max_bits + 2)
    a, b = list(combinations(range(len(blocks)), 2))[order]
    return len(blocks[a]) + len(blocks[b])


def _reordered(values: np.ndarray, order: list[int]) -> np.ndarray:
    """Move whole runs of bits, so that bit ``order[0]`` becomes the highest."""
    out, at = np.zeros_like(values), 0
    while at < 64:
        run = 1
        while at + run < 64 and order[at + run] == order[at] + run:
            run += 1
        low = 64 - order[at] - run
        part = (values >> np.uint64(low)) & np.uint64((1 << run) - 1)
        out |= part << np.uint64(64 - at - run)
        at += run
    return out


def trie_links(values: np.ndarray, front: int, max_bits: int, first: np.ndarray | None = None) -> Iterator[tuple]:
    """Index pairs of sorted, distinct fingerprints with an equal front and few differing bits.

    A trie node is a run of the sorted array below one prefix. ``first`` marks the members of
    one subtrie; if given, only pairs between it and the rest come back.
    """
    n = len(values)
    heads = values >> np.uint64(64 - front)
    starts = np.flatnonzero(np.r_[True, heads[1:] != heads[:-1]]) if n else np.zeros(0, np.int64)
    ends = np.r_[starts[1:], n].astype(np.int64)
    many = ends - starts > 1
    starts, ends = starts[many], ends[many]
    todo = [(front, starts, ends, starts, ends, np.zeros(len(starts), np.int64))]
    while todo:
        depth, a, a_end, b, b_end, bits = todo.pop()
        if len(a) > _PAIRS_AT_ONCE:
            half = len(a) // 2
            todo.append((depth, *(x[:half] for x in (a, a_end, b, b_end, bits))))
            todo.append((depth, *(x[half:] for x in (a, a_end, b, b_end, bits))))
            continue
        single = (a_end - a == 1) & (b_end - b == 1)
        if single.any():
            i, j = a[single], b[single]
            near = (i != j) & (np.bitwise_count(values[i] ^ values[j]) <= max_bits)
            i, j = i[near], j[near]
            if first is not None:
                apart = first[i] != first[j]
                i, j = i[apart], j[apart]
            if len(i):
                yield i, j
            a, a_end, b, b_end, bits = (x[~single] for x in (a, a_end, b, b_end, bits))
        if not len(a) or depth == 64:
            continue
        ones = np.r_[0, np.cumsum((values >> np.uint64(63 - depth)) & np.uint64(1), dtype=np.int64)]
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        children = []
        for left, left_end, right, right_end, differs in (
            (a, a_mid, b, b_mid, 0),
            (a_mid, a_end, b_mid, b_end, 0),
            (a, a_mid, b_mid, b_end, 1),
            (a_mid, a_end, b, b_mid, 1),
        ):
            ok = (left < left_end) & (right < right_end) & (bits + differs <= max_bits)
            if differs == 1 and left is a_mid:
                ok &= a != b  # the mirror image of the pair before it
            children.append([x[ok] for x in (left, left_end, right, right_end, bits + differs)])
        todo.append((depth + 1, *(np.concatenate(x) for x in zip(*children, strict=True))))


def _stars(n: int, links: Iterator[tuple]) -> np.ndarray:
    """For each index, the smallest index that the links lead to."""
    root = np.arange(n)
    for i, j in links:
        while True:
            a, b = root[i], root[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while True:
                up = root[root]
                if (up == root).all():
                    break
                root = up
    return root


def near_links(prints: DataFrame, column: str, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``u, v`` that connect all distinct fingerprints within ``max_bits`` of each other.

    Each task returns a star per group it connects, not all pairs, so output is linear in the
    input; chains of links keep every connection.
    """
    orders = _fronts(max_bits)
    widths = [_front_width(max_bits, k) for k in range(len(orders))]
    spread = F.explode(
        F.array(
            *[
                F.struct(F.lit(k).alias("o"), _front_key(F.col(column), orders[k], widths[k]).alias("front"))
                for k in range(len(orders))
            ]
        )
    )
    rows = prints.select(F.col(column).alias("fp"), spread.alias("t")).select("fp", "t.o", "t.front")
    crowded = (
        rows.groupBy("o", "front").count().filter(F.col("count") > TASK_FINGERPRINTS).select("o", "front", F.lit(True).alias("crowded"))
    )
    crowded = stored(crowded, "crowded-fronts")
    shards = max(1, -(-prints.count() // TASK_FINGERPRINTS))
    if crowded.isEmpty():
        rows = rows.withColumn("crowded", F.lit(None).cast("boolean"))
    else:
        rows = rows.join(crowded, ["o", "front"], "left")
    nodes = 1 << SPLIT_BITS
    # The next bits below each front name a deeper node; a crowded front makes one group for
    # each pair of such nodes, and a fingerprint joins the groups of its own node.
    node = F.array(*[_next_bits(F.col("fp"), orders[k], widths[k]) for k in range(len(orders))])
    own = F.get(node, F.col("o"))
    pairs = F.transform(
        F.sequence(F.lit(0), F.lit(nodes - 1)),
        lambda other: F.least(own, other.cast("bigint")) * nodes + F.greatest(own, other.cast("bigint")),
    )
    calm = rows.filter("crowded is null").select("fp", "o", F.pmod(F.xxhash64("front"), F.lit(shards)).alias("g"), F.lit(-1).cast("bigint").alias("pair"))
    dense = rows.filter("crowded").select("fp", "o", F.col("front").alias("g"), F.explode(pairs).alias("pair"))

    def join(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        o, pair = int(key[0]), int(key[2])
        values = group["fp"].to_numpy(np.int64).view(np.uint64)
        moved = _reordered(values, orders[o])
        rank = np.argsort(moved)
        moved, values = moved[rank], values[rank]
        first = None
        if pair >= 0 and pair // nodes != pair % nodes:
            below = (moved >> np.uint64(64 - widths[o] - SPLIT_BITS)) & np.uint64(nodes - 1)
            first = below == pair // nodes
        root = _stars(len(moved), trie_links(moved, widths[o], max_bits, first))
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"u": values[linked].view(np.int64), "v": values[root[linked]].view(np.int64)})

    return calm.union(dense).groupBy("o", "g", "pair").applyInPandas(join, "u bigint, v bigint")


def _bits(value, high: int, count: int):
    """``count`` bits of a signed 64-bit column, from bit ``high`` down (0 is the highest)."""
    return F.shiftrightunsigned(value, 64 - high - count).bitwiseAND(F.lit((1 << count) - 1).cast("bigint"))


def _taken(value, order: list[int], start: int, width: int):
    out, at = F.lit(0).cast("bigint"), start
    while at < start + width:
        run = 1
        while at + run < start + width and order[at + run] == order[at] + run:
            run += 1
        out = F.shiftleft(out, run).bitwiseOR(_bits(value, order[at], run))
        at += run
    return out


def _front_key(value, order: list[int], width: int):
    return _taken(value, order, 0, width)


def _next_bits(value, order: list[int], width: int):
    return _taken(value, order, width, SPLIT_BITS)


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """``doc_id, fp, component_id`` for each document.

    ``component_id`` is the smallest id reachable over links of ``max_bits`` differing bits,
    the document itself included. Texts without words (null, empty, blank) share fingerprint 0
    and are linked like any other. Documents with a null id belong to a component but never
    name it; a component of only such documents has a null id. Repeated rows stay repeated.
    """
    ids = documents.select(F.col(id_column).alias("doc_id"), F.col(text).alias("text"))
    marked = stored(with_fingerprint(ids, "text", "fp", shingle_words).select("doc_id", "fp"), "fingerprints")
    prints = stored(marked.groupBy("fp").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = connected_components(near_links(prints, "fp", max_bits))
    placed = prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp")
    )
    names = placed.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = placed.join(names, "root").select("fp", "component_id")
    return marked.join(classes, "fp").select("doc_id", "fp", "component_id")


def keep_one_each(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Repeated rows of one id count as one document. Rows without an id are all kept, as nothing
    tells them apart.
    """
    found = near_duplicates(documents, id_column, text, shingle_words, max_bits)
    kept = free_name(documents.columns, "kept_id")
    first = found.filter("component_id is not null").select(F.col("component_id").alias(kept)).distinct()
    named = documents.join(first, F.col(id_column) == F.col(kept), "left_semi").dropDuplicates([id_column])
    return named.union(documents.filter(F.col(id_column).isNull()))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every stored document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
