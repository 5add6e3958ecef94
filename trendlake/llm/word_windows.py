"""Fast fingerprints of word windows, and content-chosen anchors that equal passages share.

An anchor is the run of ANCHOR_WORDS words with the smallest hash in a window. Equal windows
have equal anchors, wherever they stand, so passages that repeat can be found by comparing one
in about twenty word positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlake.llm.columns import stored

ANCHOR_WORDS = 16
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_BYTES_AT_ONCE = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits, one to one."""
    x = values ^ (values >> np.uint64(31))
    x = x * np.uint64(0x7FB5D329728EA185)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, made as far as needed."""

    def __init__(self, base: int):
        self._base = base
        self._made = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self._made[0]):
            size = 1 << (n - 1).bit_length()
            self._made = tuple(
                np.cumprod(np.r_[np.uint64(1), np.full(size - 1, b, np.uint64)], dtype=np.uint64)
                for b in (self._base, pow(self._base, -1, 1 << 64))
            )
        return self._made[0][:n], self._made[1][:n]


_byte_powers, _word_powers = _Powers(_BYTE_BASE), _Powers(_WORD_BASE)
_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every word of a text, in order."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    made, at = [], 0
    while at < len(data):
        end = min(at + _BYTES_AT_ONCE, len(data))
        if end < len(data):  # cut at white space
            gaps = np.flatnonzero(_SPACE[data[at:end]])
            while not len(gaps) and end < len(data):
                end = min(end + _BYTES_AT_ONCE, len(data))
                gaps = np.flatnonzero(_SPACE[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
        part = data[at:end]
        at = end
        inside = ~_SPACE[part]
        edge = np.flatnonzero(np.diff(np.r_[False, inside, False]))
        starts, ends = edge[::2], edge[1::2]
        power, inverse = _byte_powers(len(part) + 1)
        total = np.r_[np.uint64(0), np.cumsum(_BYTE_VALUES[part] * power[:-1], dtype=np.uint64)]
        made.append(mix((total[ends] - total[starts]) * inverse[starts]))
    return np.concatenate(made) if made else np.zeros(0, np.uint64)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    power, inverse = _word_powers(len(words) + 1)
    total = np.r_[np.uint64(0), np.cumsum(words * power[:-1], dtype=np.uint64)]
    return mix((total[size:] - total[:-size]) * inverse[: len(words) - size + 1])


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor position of each window of words, and the hash of every anchor-sized run."""
    runs = run_hashes(words, ANCHOR_WORDS)
    reach = window - ANCHOR_WORDS + 1
    if len(runs) < reach:
        return np.zeros(0, np.int64), runs
    return sliding_window_view(runs, reach).argmin(axis=1) + np.arange(len(runs) - reach + 1), runs


def keyed_texts(documents: DataFrame, id_column: str, text: str) -> DataFrame:
    """``doc_id, text, version``: rows that share an id are told apart by a hash of their text."""
    body = F.coalesce(F.col(text), F.lit(""))
    return documents.select(F.col(id_column).alias("doc_id"), body.alias("text"), F.xxhash64(body).alias("version"))


def shared_anchors(texts: DataFrame, window: int) -> DataFrame:
    """``doc_id, version, anchors``: anchor positions whose words occur in another document too.

    Only these can lie in a window that repeats across documents.
    """
    kind = texts.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.iloc[at : at + 500]
                places, hashes = [], []
                for text in some["text"]:
                    positions, runs = anchors(word_hashes(text), window)
                    positions = np.unique(positions)
                    places.append(positions)
                    hashes.append(runs[positions])
                sizes = [len(p) for p in places]
                yield pd.DataFrame(
                    {
                        "doc_id": some["doc_id"].repeat(sizes).array,
                        "version": some["version"].repeat(sizes).array,
                        "at": np.concatenate(places).astype(np.int32),
                        "words": np.concatenate(hashes).view(np.int64),
                    }
                )

    found = texts.filter("doc_id is not null").mapInPandas(find, f"doc_id {kind}, version bigint, at int, words bigint")
    found = stored(found, "anchors")
    shared = found.groupBy("words").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).filter("a < b").select("words")
    listed = found.join(shared, "words").groupBy("doc_id", "version").agg(F.collect_list("at").alias("anchors"))
    return stored(listed, "shared-anchors")
