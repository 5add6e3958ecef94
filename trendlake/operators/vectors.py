"""Nearest neighbours among stored vectors, by cosine.

Vectors are scaled to length 1 and dealt to cells, each around a vector picked by a hash of its id.
A query is compared with the cells closest to it, and how many it takes for the wanted recall is
measured on a few queries when the index is built: vectors with clear groups need few cells, evenly
spread ones need most. Cells and their queries are split into blocks of bounded size, and each pair
of blocks is compared by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from trendlake.functions.text import let

#: One vector in this many becomes the centre of a cell, up to the given number of centres.
CELL_ROWS = 4096
MAX_CENTRES = 16_384
#: Elements of the vectors in one block (8 MB), and queries that are compared with a block at a time.
BLOCK_ELEMENTS = 1 << 21
QUERY_SLICE = 512
#: Queries that the recall is measured with.
TRIAL_QUERIES = 200
RECALL = 0.95
NEIGHBOURS = 10


def unit_vectors(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id, size, vector`` of every vector that has a direction, scaled to length 1.

    Vectors that are null or empty, hold a null, NaN or infinite element, or are all zero are left out.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    nonzero = F.exists("v", lambda x: x != 0)

    def divided(v: Column, by: Column) -> Column:
        return let(by, lambda n: F.transform(v, lambda x: x / n))

    # Scaling by the largest element first keeps the squares of any elements in range.
    even = divided(F.col("v"), F.array_max(F.transform("v", lambda x: F.abs(x))))
    unit = let(even, lambda v: divided(v, F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))))
    return rows.filter(finite & nonzero).select("id", F.size("v").alias("size"), unit.cast("array<float>").alias("vector"))


def pick_centres(units: DataFrame) -> DataFrame:
    """``cell, size, vector`` of the vectors that cells lie around. Few vectors need none."""
    place = F.xxhash64("id")
    picked = units.filter(F.pmod(place, F.lit(CELL_ROWS)) == 0).orderBy(place, "id").limit(MAX_CENTRES)
    return picked.select(F.monotonically_increasing_id().alias("cell"), "size", "vector")


def _by_size(centres: list[Row]) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    sizes = {c["size"] for c in centres}
    return {
        s: (
            np.array([c["cell"] for c in centres if c["size"] == s], np.int64),
            np.array([c["vector"] for c in centres if c["size"] == s], np.float32),
        )
        for s in sizes
    }


def closest_cells(units: DataFrame, centres: list[Row], most: int) -> DataFrame:
    """Add ``cells``, up to ``most`` of them from the closest on. Sizes without centres share cell -1."""
    known = _by_size(centres)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cells = pd.Series([np.array([-1])] * len(batch), index=batch.index, dtype=object)
            for size, rows in batch.groupby("size"):
                if size in known:
                    names, vectors = known[size]
                    order = np.argsort(-(np.stack(rows["vector"]) @ vectors.T), axis=1, kind="stable")[:, :most]
                    cells[rows.index] = list(names[order])
            yield batch.assign(cells=cells)

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in units.schema.fields)
    return units.mapInPandas(place, f"{kinds}, cells array<bigint>")


def in_cells(units: DataFrame, centres: list[Row]) -> DataFrame:
    """``id, size, vector, cell`` for the index."""
    return closest_cells(units, centres, 1).select("id", "size", "vector", F.col("cells")[0].alias("cell"))


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("id").orderBy(F.col("score").desc(), "neighbour_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _compare(queries: pd.DataFrame, entries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best entries of a block for each query, never the query itself."""
    if queries.empty or entries.empty:
        return pd.DataFrame({"id": [], "neighbour_id": [], "score": []})
    others, vectors = entries["id"].to_numpy(), np.stack(entries["vector"]).T
    k, found = min(k, len(others)), []
    for at in range(0, len(queries), QUERY_SLICE):
        some = queries.iloc[at : at + QUERY_SLICE]
        ids, scores = some["id"].to_numpy(), np.stack(some["vector"]) @ vectors
        scores[ids[:, None] == others[None]] = -np.inf
        top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        best = np.take_along_axis(scores, top, axis=1).ravel()
        rows = pd.DataFrame({"id": np.repeat(ids, k), "neighbour_id": others[top].ravel(), "score": best.astype(float)})
        found.append(rows[np.isfinite(best)])
    return pd.concat(found)


def search(entries: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``id, rank, neighbour_id, score`` of the ``k`` closest entries in each query's cells.

    ``entries`` come from ``in_cells`` and ``queries`` from ``closest_cells``.
    """
    asked = queries.select("id", "size", "vector", F.explode("cells").alias("cell"))
    # One row per cell and vector size: how many blocks its entries and its queries fill.
    blocks = F.ceil(F.count("*") * F.col("size") / BLOCK_ELEMENTS)
    filled = entries.groupBy("cell", "size").agg(blocks.alias("blocks"))
    wanted = asked.groupBy("cell", "size").agg(blocks.alias("parts"))
    shape = filled.join(wanted, ["cell", "size"])

    def one_of(n: str) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(1)), F.col(n))

    def each_of(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(n) - 1))

    key = ["cell", "size", "block", "part"]
    left = asked.join(shape, ["cell", "size"]).withColumn("part", one_of("parts")).withColumn("block", each_of("blocks"))
    right = entries.join(shape, ["cell", "size"]).withColumn("block", one_of("blocks")).withColumn("part", each_of("parts"))
    kind = entries.schema["id"].dataType.simpleString()
    found = left.select(*key, "id", "vector").groupBy(*key).cogroup(right.select(*key, "id", "vector").groupBy(*key)).applyInPandas(
        lambda q, e: _compare(q, e, k), f"id {kind}, neighbour_id {kind}, score double"
    )
    return _best(found, k).select("id", "rank", "neighbour_id", "score")


def cells_for_recall(entries: DataFrame, centres: list[Row], recall: float = RECALL, k: int = NEIGHBOURS) -> int:
    """How many cells a query must look at to find ``recall`` of its ``k`` closest entries on average.

    Measured for up to ``TRIAL_QUERIES`` entries, chosen by a hash, against all entries.
    """
    if not centres:
        return 1
    trials = entries.orderBy(F.xxhash64("id", F.lit(2)), "id").limit(TRIAL_QUERIES).select("id", "size", "vector").collect()
    known = _by_size(centres)
    kind = entries.schema["id"].dataType.simpleString()
    by_size = {s: pd.DataFrame([(t["id"], np.array(t["vector"], np.float32)) for t in trials if t["size"] == s], columns=["id", "vector"]) for s in known}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby("size"):
                if size in by_size:
                    cells = rows.set_index("id")["cell"]
                    best = _compare(by_size[size], rows, k)
                    yield best.assign(cell=cells.reindex(best["neighbour_id"]).to_numpy())

    found = _best(entries.mapInPandas(compare, f"id {kind}, neighbour_id {kind}, score double, cell bigint"), k)
    cells = {r["id"]: r["cells"] for r in found.groupBy("id").agg(F.collect_list("cell").alias("cells")).collect()}
    needed = []
    for size, queries in by_size.items():
        names, vectors = known[size]
        for q in queries.itertuples():
            rank = {c: i + 1 for i, c in enumerate(names[np.argsort(-(vectors @ q.vector), kind="stable")])}
            needed += [rank[c] for c in cells.get(q.id, ())]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1
