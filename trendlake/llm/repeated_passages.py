"""Removal of passages that an earlier document already holds.

The suffixes of all texts, one per word, form a suffix tree; a passage of WINDOW_WORDS words
repeats where a node at least that deep has leaves in several documents. The tree is grown by
prefix and only where it branches: suffixes whose short prefix occurs in one document alone
are set aside, and the others are extended to the full depth. Nodes are named by fingerprints
of the words on their path and reduced by aggregation, so that neither a subtree nor a node
with very many leaves has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm.columns import stored
from trendlake.llm.word_windows import anchors, keyed_texts, run_hashes, shared_anchors, word_hashes
from trendlake.sources.lake import read_table

WINDOW_WORDS = 50


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """``doc_id, version, starts``: starts of windows that also start in a smaller document id."""
    kind = texts.schema["doc_id"].dataType.simpleString()

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                some = batch.iloc[at : at + 200]
                places, nodes = [], []
                for text, shared in zip(some["text"], some["anchors"], strict=True):
                    words = word_hashes(text)
                    chosen, _ = anchors(words, window)
                    starts = np.flatnonzero(np.isin(chosen, shared))
                    places.append(starts)
                    nodes.append(run_hashes(words, window)[starts])
                sizes = [len(p) for p in places]
                yield pd.DataFrame(
                    {
                        "doc_id": some["doc_id"].repeat(sizes).array,
                        "version": some["version"].repeat(sizes).array,
                        "start": np.concatenate(places).astype(np.int32),
                        "node": np.concatenate(nodes).view(np.int64),
                    }
                )

    branching = texts.join(shared_anchors(texts, window), ["doc_id", "version"])
    leaves = branching.select("doc_id", "version", "text", "anchors").mapInPandas(
        extend, f"doc_id {kind}, version bigint, start int, node bigint"
    )
    leaves = stored(leaves, "window-leaves")
    first = leaves.groupBy("node").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).filter("least < most")
    later = leaves.join(first, "node").filter("doc_id > least")
    return later.groupBy("doc_id", "version").agg(F.collect_list("start").alias("starts"))


def remove_repeats(
    documents: DataFrame, id_column: str = "doc_id", text: str = "text", window: int = WINDOW_WORDS
) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for each document; ``kept`` is the remaining text.

    Every word in a window that also starts in a document with a smaller id goes; windows are
    judged on the input. Kept words are joined by one space. Null texts have no words. Rows
    that share an id never remove each other's words; documents with a null id stay whole.
    """
    texts = keyed_texts(documents, id_column, text)
    kind = texts.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, gone, kept = [], [], []
            for body, starts in zip(batch["text"], batch["starts"], strict=True):
                words = body.encode().split()
                sizes.append(len(words))
                if starts is None:
                    gone.append(0)
                else:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, np.asarray(starts) + window, -1)
                    stay = np.cumsum(change[:-1]) == 0
                    gone.append(len(words) - int(stay.sum()))
                    words = [words[i] for i in np.flatnonzero(stay)]
                kept.append(b" ".join(words).decode())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": sizes, "n_removed": gone, "kept": kept})

    starts = stored(repeated_windows(texts, window), "repeated-windows")
    joined = texts.join(starts, ["doc_id", "version"], "left").select("doc_id", "text", "starts")
    return joined.mapInPandas(cut, f"doc_id {kind}, n_words bigint, n_removed bigint, kept string")


def unrepeated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Word counts and a hash of what is left of every stored document without repeats."""
    left = remove_repeats(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
