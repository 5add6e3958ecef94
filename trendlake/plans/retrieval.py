"""Retrieval jobs: briefs against the current trend documents, and the embedding index sync."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.operators import gold, prompts, retrieval, rules, silver, vectors
from trendlake.plans.layers import DEFAULT_AS_OF, _lake
from trendlake.sources.lake import Lake, materialize, read_table


def trend_documents(signals_raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Current trend documents built from raw trend signals through silver and gold."""
    return gold.gold_trend_documents(gold.gold_trends(silver.silver_trend_signals(signals_raw)), as_of)


def brief_queries(requests: DataFrame) -> DataFrame:
    """Trend requests whose brief is not missing, with the stripped brief as query text."""
    return rules.validate_brief(requests).filter(F.col("brief_status") != "missing")


def trend_retrieval_topk(spark: SparkSession, root: str, k: int = retrieval.DEFAULT_K) -> DataFrame:
    docs = trend_documents(read_table(spark, root, "trend_signals_raw"))
    return retrieval.top_k_exact(brief_queries(read_table(spark, root, "agent_requests")), docs, k)


def trend_retrieval_ann(
    spark: SparkSession, root: str, k: int = retrieval.DEFAULT_K, per_term: int = retrieval.PER_TERM
) -> DataFrame:
    docs = trend_documents(read_table(spark, root, "trend_signals_raw"))
    return retrieval.top_k_approximate(brief_queries(read_table(spark, root, "agent_requests")), docs, k, per_term)


def prompt_trend(spark: SparkSession, root: str, instruction: str = "") -> DataFrame:
    requests = read_table(spark, root, "agent_requests")
    found = trend_retrieval_topk(spark, root)
    return prompts.prompt_trend(requests, found, instruction)


def previous_and_current(signals_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Document snapshots before and after the newest landing."""
    newest = signals_raw.agg(F.max("ingested_at").alias("_newest"))
    before = signals_raw.join(F.broadcast(newest), F.col("ingested_at") < F.col("_newest")).drop("_newest")
    return trend_documents(before), trend_documents(signals_raw)


def sync_document_index(
    lake: Lake,
    previous_docs: DataFrame,
    current_docs: DataFrame,
    embedder: retrieval.Embedder | None = None,
) -> DataFrame:
    """Bring the lake's document index to the current documents and return what changed.

    An absent index is first built from the previous documents. Each sync stores a new version
    beside the one it reads.
    """
    if not lake.exists("index", "documents"):
        lake.overwrite(retrieval.build_index(previous_docs, embedder), "index", "documents")
    old = lake.read("index", "documents")
    current = materialize(retrieval.document_snapshot(current_docs))
    lake.overwrite(retrieval.sync_index(old, current, embedder), "index", "documents")
    return retrieval.diff_index(old, current)


def embedding_sync(spark: SparkSession, root: str, lake: Lake | None = None) -> DataFrame:
    lake = _lake(spark, lake, "embedding_sync")
    previous, current = previous_and_current(read_table(spark, root, "trend_signals_raw"))
    return lake.overwrite(sync_document_index(lake, previous, current), "index", "changes")


def brief_retrieval_changes(
    spark: SparkSession, root: str, lake: Lake | None = None, k: int = retrieval.DEFAULT_K
) -> DataFrame:
    """Briefs whose closest trends differ between the stored index before and after its sync.

    Both searches read the word counts kept in the index, so no document is processed again.
    """
    lake = _lake(spark, lake, "brief_retrieval_changes")
    previous, current = previous_and_current(read_table(spark, root, "trend_signals_raw"))
    if not lake.exists("index", "documents"):
        lake.overwrite(retrieval.build_index(previous), "index", "documents")
    before = lake.read("index", "documents")
    sync_document_index(lake, previous, current)
    after = lake.read("index", "documents")
    briefs = retrieval.brief_vectors(brief_queries(read_table(spark, root, "agent_requests")))

    def closest(index: DataFrame, name: str) -> DataFrame:
        found = retrieval.rank_documents(briefs, index, k).groupBy("request_id").agg(
            F.sort_array(F.collect_list(F.struct("rank", "document_id"))).alias("_found")
        )
        return found.select("request_id", F.col("_found.document_id").alias(name))

    none = F.array().cast("array<string>")
    out = (
        briefs.select("request_id")
        .join(closest(before, "ids_before"), "request_id", "left")
        .join(closest(after, "ids_after"), "request_id", "left")
        .select("request_id", F.coalesce("ids_before", none).alias("ids_before"), F.coalesce("ids_after", none).alias("ids_after"))
    )
    return out.withColumn("changed", F.col("ids_before") != F.col("ids_after"))


# ---------------------------------------------------------------- search over stored embeddings


def _entries(lake: Lake) -> DataFrame:
    """The vectors that the stored index holds now.

    Every change is appended with a number. Only ids that changed after the first load are compared.
    """
    log = lake.read("index", "vectors")
    later = log.filter("change > 1").groupBy(F.col("id").alias("_id")).agg(F.max("change").alias("_newest"))
    rows = log.join(later, F.col("id") == F.col("_id"), "left")
    return rows.filter("(_newest is null or change = _newest) and vector is not null").select("id", "size", "vector", "cell")


def _log_vectors(lake: Lake, rows: DataFrame, change: int) -> None:
    lake.append(rows.withColumn("change", F.lit(change)), "index", "vectors")


def create_vector_index(lake: Lake, embeddings: DataFrame, id_column: str = "vec_id", vector: str = "embedding") -> None:
    """Store the vectors with a direction in the lake's index, and how many cells a search looks at."""
    units = materialize(vectors.unit_vectors(embeddings, id_column, vector))
    centres = lake.overwrite(vectors.pick_centres(units), "index", "vector_cells").collect()
    _log_vectors(lake, vectors.in_cells(units, centres), 1)
    looked_at = vectors.cells_for_recall(_entries(lake), centres)
    lake.overwrite(lake.spark.createDataFrame([(looked_at,)], "cells int"), "index", "vector_search")


def update_vector_index(
    lake: Lake, changed: DataFrame | None = None, deleted: DataFrame | None = None, id_column: str = "vec_id", vector: str = "embedding"
) -> None:
    """Add or replace entries and delete others, without touching the rest of the index.

    A changed vector without a direction leaves the index. ``deleted`` has the ids to delete; an id
    in both is deleted.
    """
    change = 1 + lake.read("index", "vectors").agg(F.max("change")).first()[0]
    gone = [df.select(F.col(id_column).alias("id")) for df in (changed, deleted) if df is not None]
    if changed is not None:
        units = vectors.unit_vectors(changed, id_column, vector)
        if deleted is not None:
            units = units.join(gone[1], "id", "left_anti")
        units = materialize(units)
        _log_vectors(lake, vectors.in_cells(units, lake.read("index", "vector_cells").collect()), change)
        gone = [df.join(units, "id", "left_anti") for df in gone]
    for ids in gone:
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("size", "int"), ("vector", "array<float>"), ("cell", "bigint"))]
        _log_vectors(lake, ids.distinct().select("id", *nothing), change)


def search_vector_index(
    lake: Lake, queries: DataFrame, k: int = vectors.NEIGHBOURS, id_column: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` stored entries closest to each query vector, other than the entry with the query's id."""
    centres = lake.read("index", "vector_cells").collect()
    looked_at = lake.read("index", "vector_search").first()["cells"]
    asked = vectors.closest_cells(vectors.unit_vectors(queries, id_column, vector), centres, looked_at)
    found = vectors.search(_entries(lake), asked, k)
    return found.select(F.col("id").alias(id_column), "rank", "neighbour_id", "score")


def embedding_search(spark: SparkSession, root: str, k: int = vectors.NEIGHBOURS, lake: Lake | None = None) -> DataFrame:
    """The entries closest in meaning to each stored embedding, answered from the lake's index."""
    lake = _lake(spark, lake, "embedding_search")
    embeddings = read_table(spark, root, "embeddings")
    if not lake.exists("index", "vector_search"):
        create_vector_index(lake, embeddings)
    return search_vector_index(lake, embeddings, k)
