"""Token ids in ORC files: encode documents, write them in order, and read them back.

ORC keeps ids as run-length encoded integers, splits files into stripes that are read in
parallel, and holds row indexes and Bloom filters on the document id, so that a lookup by id
reads few stripes. Rows carry the number of the part they were written in and their token offset
within it; a small table of part totals turns both into a corpus-wide offset.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlake.sources.lake import new_workspace, read_table

END_ID = 1
ORC_OPTIONS = {
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "10000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
#: Pieces of words whose ids a worker remembers before it starts anew (about 150 bytes each).
CACHED_PIECES = 500_000
#: Texts are encoded together until they hold this many bytes.
BYTES_AT_ONCE = 16 << 20
_LETTERS = "".join(map(chr, [*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100)]))
#: Without the apostrophe, which may belong to the letters after it.
_MARKS = "".join(c for c in map(chr, range(0x21, 0x7F)) if not c.isalnum() and c != "'")
_PLAIN_WORD = rf"^(?P<before>[{re.escape(_MARKS)}]*)(?P<letters>[{_LETTERS}]*)(?P<after>[{re.escape(_MARKS)}]*)$"


def runs(texts: pa.Array) -> Iterator[slice]:
    """Slices of consecutive texts that hold about BYTES_AT_ONCE bytes, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BYTES_AT_ONCE)) + 1
    return map(slice, [0, *cuts.tolist()], [*cuts.tolist(), len(texts)])


def id_lists(values: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Lists of the given lengths over 4-byte ids."""
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(lengths)].astype(np.int32), pa.array(values, pa.int32()))


class WordEncoder:
    """Encodes texts with a tokenizer that treats white space only as a word boundary.

    A word's ids then do not depend on its neighbours, so each distinct word is encoded once.
    """

    def __init__(self, tokenizer_file: str):
        # Spark runs one task per core; the tokenizer's own threads would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._added = [t.content.lower() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._symbols = self._find_symbols()
        self._forget()

    def _find_symbols(self) -> dict[int, str] | None:
        """What the model sees for each letter and mark, if the tokenizer splits letters from marks and nowhere else."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer

        def pieces(text: str) -> list[str]:
            text = normalizer.normalize_str(text) if normalizer else text
            return [p for p, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

        symbols = {ord(c): "".join(pieces(c)) for c in _LETTERS + _MARKS}
        parts = [_MARKS, _LETTERS, _MARKS[::-1]]
        return symbols if pieces("".join(parts)) == [p.translate(symbols) for p in parts] else None

    def _forget(self) -> None:
        # An empty piece has no ids.
        self._places, self._ids, self._lengths = {"": 0}, array("i"), array("i", [0])

    def _remember(self, pieces: list[str], encode: Callable[[list[str]], Iterable[list[int]]]) -> np.ndarray:
        """The place of each piece among the remembered ones; new ones are encoded."""
        new = list(set(pieces).difference(self._places))
        self._places.update(zip(new, range(len(self._lengths), len(self._lengths) + len(new)), strict=True))
        for ids in encode(new):
            self._ids.extend(ids)
            self._lengths.append(len(ids))
        return np.fromiter(map(self._places.__getitem__, pieces), np.int64, len(pieces))

    def _encode_pieces(self, pieces: list[str]) -> Iterator[list[int]]:
        tokenize = self._tokenizer.model.tokenize
        return ([t.id for t in tokenize(p)] for p in pieces)

    def _encode_whole(self, words: list[str]) -> Iterator[list[int]]:
        # The space tells whole words from pieces.
        found = self._tokenizer.encode_batch_fast([w[1:] for w in words], add_special_tokens=False)
        return (e.ids for e in found)

    def encode_distinct(self, words: pa.Array) -> pa.ListArray:
        """Ids of each word.

        Many words share their letters and differ in the marks around them, so letters and marks
        are encoded apart. The tokenizer takes all other words whole, and those with an added token.
        """
        if len(self._places) > CACHED_PIECES:
            self._forget()
        places = np.zeros((len(words), 3), np.int64)
        plain = np.zeros(len(words), bool)
        if self._symbols:
            parts = pc.extract_regex(words, _PLAIN_WORD)
            lower = pc.ascii_lower(words)
            added = [pc.match_substring(lower, t).to_numpy(zero_copy_only=False) for t in self._added]
            plain = parts.is_valid().to_numpy(zero_copy_only=False) & ~np.any([plain, *added], axis=0)
            for i, part in enumerate(parts.filter(pa.array(plain)).flatten()):
                distinct = part.dictionary_encode()
                pieces = "\n".join(distinct.dictionary.to_pylist()).translate(self._symbols).split("\n")
                if len(distinct):
                    places[plain, i] = self._remember(pieces, self._encode_pieces)[distinct.indices]
        others = [f" {w}" for w in words.filter(pa.array(~plain)).to_pylist()]
        places[~plain, 0] = self._remember(others, self._encode_whole)
        lengths = np.array(self._lengths)
        ids = id_lists(np.array(self._ids, np.int32), lengths).take(pa.array(places.ravel())).flatten()
        return id_lists(ids.to_numpy(), lengths[places].sum(1))

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Ids of each whole text, then the end id; null is an empty text."""
        split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
        words = split.flatten().dictionary_encode()
        known = self.encode_distinct(words.dictionary)
        known = pa.concat_arrays([known, pa.array([[end_id]], known.type)])
        ends = np.cumsum(pc.list_value_length(split).to_numpy())
        order = np.insert(words.indices.to_numpy(), ends, len(known) - 1)
        ids = known.take(pa.array(order))
        # One more word, the end, for each text before.
        cuts = np.r_[0, ends + np.arange(1, len(ends) + 1)]
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(cuts)), ids.flatten())


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text: str = "text",
    order: Sequence[str | Column] | None = None,
    end_id: int = END_ID,
) -> None:
    """Write ``doc_id, n_tokens, part, part_start, ids`` as ORC files at a new path.

    Files, and rows within them, follow ``order`` (by default the document id, nulls first;
    rows that share an id follow their text). An empty table gives an empty dataset.
    """
    keys = [F.col(c) if isinstance(c, str) else c for c in (order or [id_column, text])]
    names = [f"k{i}" for i in range(len(keys))]
    rows = documents.select(
        F.col(id_column).alias("doc_id"), F.col(text).alias("text"), *[k.alias(n) for k, n in zip(keys, names, strict=True)]
    )
    # Equal range keys share a partition, so the range may use the first key alone.
    ranged = rows.repartitionByRange(*(names if order else names[:1])).sortWithinPartitions(*names)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for run in runs(batch["text"]):
                ids = encoder.encode(batch["text"][run], end_id)
                sizes = pc.list_value_length(ids).to_numpy().astype(np.int64)
                ends = start + np.cumsum(sizes)
                found = [batch["doc_id"][run], sizes, np.full(len(ids), part, np.int32), ends - sizes, ids]
                start = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(f) if isinstance(f, np.ndarray) else f for f in found],
                    ["doc_id", "n_tokens", "part", "part_start", "ids"],
                )

    kind = rows.schema["doc_id"].dataType.simpleString()
    encoded = ranged.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_tokens bigint, part int, part_start bigint, ids array<int>"
    )
    encoded.write.options(**ORC_OPTIONS).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` for each stored document.

    ``start`` counts the ids of all documents before it in the stored order.
    """
    rows = spark.read.orc(path)
    # One row per part: small enough to order in one task and to broadcast.
    totals = rows.groupBy(F.col("part").alias("of_part")).agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("of_part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return rows.join(F.broadcast(parts), F.col("part") == F.col("of_part")).select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )


@F.pandas_udf(T.LongType())
def ids_checksum(ids: pd.Series) -> pd.Series:
    """CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""
    return ids.map(lambda x: zlib.crc32(np.asarray(x).astype("<u4").tobytes())).astype("int64")


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Offsets, lengths and checksums of every stored document, read back from token files."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = new_workspace(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, os.path.join(folder, "word_bpe_49k.json"))
    stored = read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", ids_checksum("ids").alias("ids_crc32"))
