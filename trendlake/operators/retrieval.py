"""Trend document retrieval and the embedding index.

Texts become term-count vectors (words are maximal runs of Unicode letters or digits,
lower-cased). The score of a brief against a document is their cosine.

A brief's ranking depends only on the words it shares with the documents and on its length, so
briefs are first reduced to distinct profiles. Each profile then gets its candidates in two ways
that together always hold the true best ``k``:

* words found in few documents are joined with the documents that hold them;
* documents with equal counts of common words and equal length score the same for every profile
  that shares no rarer word with them, so profiles are compared with one row per such group, and
  the first documents of the best groups become candidates. Upper bounds on the scores leave out
  groups that can't be among the best.

``embedding_sync`` jobs diff two document snapshots and embed only inserted and updated text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.functions.text import let, term_counts, vector_norm, words
from trendlake.sources.lake import materialize

DEFAULT_K = 3
SCORE_DIGITS = 9
EMBEDDING_DIM = 64
# A word is common if more than this share of the documents hold it. There can be at most
# (mean distinct words of a document) / COMMON_SHARE such words, however many documents there are.
COMMON_SHARE = 0.02
# The approximate search looks at this many documents for each rarer word of a brief.
PER_TERM = 200


def vectors(df: DataFrame, id_cols: list[str], text: str) -> DataFrame:
    """Id columns plus ``terms`` (array of (term, tf)) and ``norm`` of the text's word counts."""
    tc = term_counts(F.col(text))
    return df.select(*id_cols, tc.alias("terms")).withColumn("norm", vector_norm(F.col("terms")))


def document_vectors(docs: DataFrame) -> DataFrame:
    return vectors(docs, ["document_id", "document_text"], "document_text")


def _cosine(dot: Column, norm_a: Column, norm_b: Column) -> Column:
    return F.when(norm_a * norm_b > 0, dot / (norm_a * norm_b)).otherwise(F.lit(0.0))


def _dot(a: Column, b: Column) -> Column:
    """Dot product of two term-count arrays."""
    counts = F.map_from_entries(F.transform(b, lambda t: F.struct(t["term"], t["tf"])))
    return F.aggregate(
        a, F.lit(0.0), lambda acc, t: acc + t["tf"] * F.coalesce(F.try_element_at(counts, t["term"]), F.lit(0.0))
    )


def _first(df: DataFrame, k: int, by: list[str], order: list[Column]) -> DataFrame:
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def _profiles(briefs: DataFrame, vocabulary: DataFrame, with_norm: bool) -> DataFrame:
    """Each brief with the words it shares with the documents and a key for equal profiles."""
    shared = (
        briefs.select("request_id", "norm", F.explode_outer("terms").alias("t"))
        .select("request_id", "norm", "t.term", "t.tf")
        .join(vocabulary, "term", "left")
        .groupBy("request_id", "norm")
        .agg(F.sort_array(F.collect_list(F.when(F.col("common").isNotNull(), F.struct("term", "tf", "common")))).alias("shared"))
        .withColumn("profile_norm", F.col("norm") if with_norm else F.lit(1.0))
    )
    return shared.withColumn("profile", F.md5(F.to_json(F.struct("shared", "profile_norm"))))


def _document_groups(postings: DataFrame, entries: DataFrame, longest: float, k: int) -> DataFrame:
    """Documents with a ``group`` of equal counts of common words and equal length, at most ``k`` of each.

    Of documents with equal counts of common words the shortest score best, so groups behind ``k``
    shorter ones are left out. Beyond a certain length scores can round to equal values and their
    order depends on the ids; such groups stay. ``longest`` is the greatest length of a brief.
    """
    counts = F.md5(F.to_json(F.sort_array(F.collect_list(F.struct("term", "tf"))))).alias("counts")
    members = postings.filter("common").groupBy("doc").agg(counts).join(entries, "doc")
    by_length = Window.partitionBy("counts").orderBy("norm")
    lengths = members.select("counts", "norm").distinct().withColumn("shorter", F.row_number().over(by_length))
    # Scores of two such groups differ by at least 1 / (2 * brief length * document length ** 3).
    surely_apart = 2 * longest * F.pow("norm", F.lit(3)) < 10**SCORE_DIGITS
    useful = lengths.filter(~surely_apart | (F.col("shorter") <= k)).drop("shorter")
    grouped = members.join(useful, ["counts", "norm"]).withColumn("group", F.concat_ws(" ", "counts", F.col("norm").cast("string")))
    return _first(grouped, k, ["group"], [F.col("document_id"), F.col("document_text")])


def _needed_words(profiles: DataFrame, postings: DataFrame, entries: DataFrame, k: int) -> DataFrame:
    """``profile, profile_norm, term, tf`` for the common words that lead to the best ``k`` documents.

    The documents in which one of its words weighs most give each profile a score that its best
    ``k`` must reach. A word adds no more to a score than in the document where it weighs most. Words
    whose greatest shares together stay below that score can't lift a document to it alone, so
    documents with none of the other words need not be looked at.
    """
    weighed = postings.filter("common").select("term", "doc", (F.col("tf") / F.col("norm")).alias("weight"))
    leaders = materialize(_first(weighed, k, ["term"], [F.col("weight").desc(), F.col("doc")]))
    shared = profiles.select("profile", "profile_norm", F.explode("shared").alias("t")).filter("t.common").select(
        "profile", "profile_norm", "t.term", "t.tf"
    )
    seeds = shared.join(leaders, "term").select("profile", "doc").distinct()
    scored = seeds.join(entries, "doc").join(profiles, "profile").select(
        "profile", "doc", (_dot(F.col("shared"), F.col("terms")) / (F.col("profile_norm") * F.col("norm"))).alias("score")
    )
    reached = _first(scored, k, ["profile"], [F.col("score").desc(), F.col("doc")]).groupBy("profile").agg(
        F.when(F.count("*") == k, F.min("score")).otherwise(F.lit(0.0)).alias("reached")
    )
    most = leaders.filter("rank = 1").select("term", "weight")
    share = F.col("tf") * F.col("weight") / F.col("profile_norm")
    up_to_here = Window.partitionBy("profile").orderBy("share", "term").rowsBetween(Window.unboundedPreceding, 0)
    bounded = shared.join(most, "term").withColumn("share", share).withColumn("together", F.sum("share").over(up_to_here))
    # The margin covers rounding, so a document that ties with the last one is not lost.
    return bounded.join(reached, "profile").filter(F.col("together") >= F.col("reached") - 10 ** (1 - SCORE_DIGITS)).select(
        "profile", "profile_norm", "term", "tf"
    )


def compared_groups(profiles: DataFrame, postings: DataFrame, entries: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """``profile, group`` pairs whose score has to be computed, and the groups' documents."""
    longest = profiles.agg(F.max("profile_norm")).first()[0] or 1.0
    members = materialize(_document_groups(postings, entries, longest, k))
    head_terms = members.filter("rank = 1").select("group", "doc").join(postings.filter("common"), "doc").select("group", "term")
    needed = _needed_words(profiles, postings, entries, k)
    return needed.join(head_terms, "term").select("profile", "group").distinct(), members


def _group_candidates(profiles: DataFrame, postings: DataFrame, entries: DataFrame, k: int) -> DataFrame:
    """The first documents of the ``k`` groups that score best on common words alone."""
    pairs, members = compared_groups(profiles, postings, entries, k)
    heads = members.filter("rank = 1").select("group", "document_id", "document_text", "terms", F.col("norm").alias("doc_norm"))
    common = F.filter("shared", lambda t: t["common"])
    scored = pairs.join(heads, "group").join(profiles, "profile").withColumn("dot", _dot(common, F.col("terms")))
    score = F.round(_cosine(F.col("dot"), F.col("profile_norm"), F.col("doc_norm")), SCORE_DIGITS)
    best = _first(scored, k, ["profile"], [score.desc(), F.col("document_id"), F.col("document_text")])
    return best.select("profile", "group").join(members.select("group", "doc"), "group").select("profile", "doc")


def indexed(documents: DataFrame, k: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Distinct documents, the words in them with a mark for common ones, and the words of each document."""
    entries = materialize(
        documents.groupBy("document_id", "document_text")
        .agg(F.any_value("terms").alias("terms"), F.any_value("norm").alias("norm"),
             F.least(F.count(F.lit(1)), F.lit(k)).cast("int").alias("copies"))
        .withColumn("doc", F.md5(F.to_json(F.struct("document_id", "document_text"))))
    )
    occurrences = entries.select("doc", "norm", F.explode("terms").alias("t")).select("doc", "norm", "t.term", "t.tf")
    common = F.count(F.lit(1)) > COMMON_SHARE * entries.count()
    vocabulary = materialize(occurrences.groupBy("term").agg(common.alias("common")))
    return entries, vocabulary, occurrences.join(vocabulary, "term")


def distinct_profiles(located: DataFrame) -> DataFrame:
    return located.groupBy("profile").agg(
        F.any_value("shared").alias("shared"), F.any_value("profile_norm").alias("profile_norm")
    )


def rank_documents(
    briefs: DataFrame, documents: DataFrame, k: int = DEFAULT_K, per_term: int | None = None
) -> DataFrame:
    """The ``k`` best documents per brief: score (rounded) descending, then id, then text.

    ``briefs`` has a unique ``request_id`` and ``documents`` has ``document_id`` and
    ``document_text``; both have the ``terms`` and ``norm`` of ``vectors``. A text without words
    scores 0. With ``per_term`` the search is approximate: of the documents that hold a rarer word
    it looks only at the ``per_term`` in which that word weighs most.
    """
    entries, vocabulary, postings = indexed(documents, k)
    by_id = [F.col("document_id"), F.col("document_text")]

    located = materialize(_profiles(briefs, vocabulary, with_norm=per_term is None))
    profiles = distinct_profiles(located)

    rare = postings.filter("not common")
    if per_term is not None:
        rare = _first(rare, per_term, ["term"], [(F.col("tf") / F.col("norm")).desc(), F.col("doc")])
    # No word is empty, so the empty term can offer the first documents to every profile: they
    # are the best where nothing is shared.
    fallback = entries.orderBy(*by_id).limit(k).select(F.lit("").alias("term"), "doc")
    rare_terms = F.transform(F.filter("shared", lambda t: ~t["common"]), lambda t: t["term"])
    by_rare_term = (
        profiles.select("profile", F.explode(F.concat(rare_terms, F.array(F.lit("")))).alias("term"))
        .join(rare.select("term", "doc").unionByName(fallback), "term")
        .select("profile", "doc")
    )
    candidates = by_rare_term.unionByName(_group_candidates(profiles, postings, entries, k)).distinct()

    scored = (
        candidates.join(entries.withColumnRenamed("norm", "doc_norm"), "doc")
        .join(profiles, "profile")
        .withColumn("dot", _dot(F.col("shared"), F.col("terms")))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    )
    score = F.round(_cosine(F.col("dot"), F.col("profile_norm"), F.col("doc_norm")), SCORE_DIGITS)
    best = _first(scored, k, ["profile"], [score.desc(), *by_id]).select(
        "profile", "rank", "document_id", "document_text", "dot", "doc_norm"
    )
    return located.select("request_id", "norm", "profile").join(best, "profile").select(
        "request_id", "rank", "document_id", "document_text",
        _cosine(F.col("dot"), F.col("norm"), F.col("doc_norm")).alias("score"),
    )


def brief_vectors(queries: DataFrame, query_id: str = "request_id", query_text: str = "brief_clean") -> DataFrame:
    return vectors(queries, [query_id], query_text).withColumnRenamed(query_id, "request_id")


def top_k_exact(queries: DataFrame, docs: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """The ``k`` documents closest to each query's ``brief_clean``."""
    return rank_documents(brief_vectors(queries), document_vectors(docs), k)


def top_k_approximate(
    queries: DataFrame, docs: DataFrame, k: int = DEFAULT_K, per_term: int = PER_TERM
) -> DataFrame:
    """Close documents per query, from a number of candidates that does not grow with the documents.

    Every returned score is exact; a document may be missed if more than ``per_term`` others hold
    the same rarer word with more weight.
    """
    found = rank_documents(brief_vectors(queries), document_vectors(docs), k, per_term)
    # Texts can share an id; a document is listed once, with its best text.
    once = _first(found, 1, ["request_id", "document_id"], [F.col("rank")])
    w = Window.partitionBy("request_id").orderBy(F.col("score").desc(), "document_id")
    return once.withColumn("rank", F.row_number().over(w)).select("request_id", "rank", "document_id", "score")


# ---------------------------------------------------------------- embedding index


Embedder = Callable[[pd.Series], list]


def hashed_bag_of_words(terms: str | Column, dim: int = EMBEDDING_DIM) -> Column:
    """Deterministic embedding of term counts: signed feature hashing, scaled to length 1."""
    terms = F.col(terms) if isinstance(terms, str) else terms

    def hashed(t: Column) -> Column:
        return let(F.crc32(t["term"].cast("binary")), lambda h: F.struct(
            (h % dim).alias("slot"),
            F.when(F.shiftright(h, 16).bitwiseAND(F.lit(1)) == 1, t["tf"]).otherwise(-t["tf"]).alias("weight"),
        ))

    def slots(found: Column) -> Column:
        def total(i: Column) -> Column:
            return F.aggregate(found, F.lit(0.0), lambda acc, h: acc + F.when(h["slot"] == i, h["weight"]).otherwise(F.lit(0.0)))

        return F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), total)

    def scaled(v: Column) -> Column:
        length = F.greatest(F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, y: acc + y * y)), F.lit(1e-12))
        return let(length, lambda n: F.transform(v, lambda x: (x / n).cast("float")))

    return let(let(F.transform(terms, hashed), slots), scaled)


def document_snapshot(docs: DataFrame) -> DataFrame:
    """One row per document id: its first text by code point, and a hash of all its texts."""
    grouped = docs.groupBy("document_id").agg(F.array_sort(F.collect_list("document_text")).alias("_texts"))
    return grouped.select(
        "document_id",
        F.get("_texts", F.lit(0)).alias("document_text"),
        F.sha2(F.to_json(F.col("_texts")), 256).alias("text_hash"),
    )


def diff_index(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Per document id found in either snapshot: insert, delete, update or unchanged."""
    p = previous.select("document_id", F.col("text_hash").alias("_old"))
    c = current.select("document_id", F.col("text_hash").alias("_new"))
    j = p.join(c, "document_id", "full_outer")
    change = (
        F.when(F.col("_old").isNull(), F.lit("insert"))
        .when(F.col("_new").isNull(), F.lit("delete"))
        .when(F.col("_old") != F.col("_new"), F.lit("update"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select("document_id", change.alias("change")).withColumn(
        "needs_embedding", F.col("change").isin("insert", "update")
    )


INDEX_SCHEMA = T.StructType(
    [
        T.StructField("document_id", T.StringType()),
        T.StructField("document_text", T.StringType()),
        T.StructField("text_hash", T.StringType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]
)


def embed(snapshot: DataFrame, embedder: Embedder | None = None) -> DataFrame:
    """Add ``embedding``, ``terms`` and ``norm`` to every row of a document snapshot.

    ``embedder`` gets the word lists of one Arrow batch at a time; without one, words are hashed.
    """
    columns = ["document_id", "document_text", "text_hash"]
    if embedder is None:
        counted = vectors(snapshot, columns, "document_text")
        return counted.select(*columns, hashed_bag_of_words("terms").alias("embedding"), "terms", "norm")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield b[columns].assign(embedding=embedder(b["_w"]))

    embedded = snapshot.select(*columns, words("document_text").alias("_w")).mapInPandas(run, INDEX_SCHEMA)
    return vectors(embedded, [*columns, "embedding"], "document_text").select(*columns, "embedding", "terms", "norm")


def build_index(docs: DataFrame, embedder: Embedder | None = None) -> DataFrame:
    return embed(document_snapshot(docs), embedder)


def sync_index(previous_index: DataFrame, current: DataFrame, embedder: Embedder | None = None) -> DataFrame:
    """The next index version from a current snapshot: unchanged rows are kept, changed text is
    embedded, deleted ids go."""
    hashes = current.select("document_id", "text_hash")
    kept = previous_index.join(hashes, ["document_id", "text_hash"], "left_semi")
    changed = current.join(previous_index.select("document_id", "text_hash"), ["document_id", "text_hash"], "left_anti")
    return kept.unionByName(embed(changed, embedder))
