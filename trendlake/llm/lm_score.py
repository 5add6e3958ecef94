"""Scores of whole texts by a language model learned from part of the corpus.

Texts are encoded once and stored in chunks. Word counts, and subword counts by topic, come
from every training document, and so do the topics' outlines and the attention weights: both start
from about SAMPLE_TEXTS documents and are then fitted to all of them. A chunk is then scored together
with the corpus counts of its own distinct words, so no task needs the whole vocabulary.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm import attention
from trendlake.llm.columns import stored
from trendlake.llm.token_files import WordEncoder, id_lists, runs
from trendlake.llm.word_windows import mix
from trendlake.sources.lake import read_table

SAMPLE_TEXTS = 1500
SAMPLE_IDS = 4096
TOPICS = 12
#: A chunk ends with the text that brings it to this many ids.
CHUNK_IDS = 1_500_000
#: Texts are scored together until they hold this many ids.
IDS_AT_ONCE = 50_000
#: Windows of the first documents from which the attention weights start.
START_WINDOWS = 20_000
#: Times that all training texts are dealt out to topics anew.
TOPIC_ROUNDS = 2
#: Windows per step, and learning rate, when attention goes over all training texts.
STEP_WINDOWS, RATE = 64, 0.001
#: Share of a topic's word chances that follows the counts of all topics together.
SHARED = 0.05
#: How the byte-level vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORDS, _IDS, _FOLLOWS = range(3)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def read_ranks(rank_file: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level vocabulary."""
    with open(rank_file, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def word_starts(rank_file: str, end_id: int) -> np.ndarray:
    """For each id up to the end id, whether it begins with a space."""
    starts = np.zeros(end_id + 1, bool)
    starts[[i for token, i in read_ranks(rank_file).items() if token.startswith(b" ")]] = True
    return starts


class SpacedWordEncoder(WordEncoder):
    """Encodes words, each after a space, with a byte-level vocabulary: no text is changed or lost."""

    def __init__(self, rank_file: str, end_id: int):
        import tiktoken

        self._starts = word_starts(rank_file, end_id)
        self._encoding = tiktoken.Encoding(
            "words", pat_str=SPLIT, mergeable_ranks=read_ranks(rank_file), special_tokens={}
        )

    def _encode_some(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids one after another, and how many each word has."""
        text = " " + " ".join(words)
        # Many words are encoded at once and told apart by their spaces, unless one holds white
        # space of its own, which might join its neighbour's.
        if text.split() == words:
            ids = np.asarray(self._encoding.encode_to_numpy(text), np.int32)
            first = np.flatnonzero(self._starts[ids])
            if len(first) == len(words):
                return ids, np.diff(np.r_[first, len(ids)])
        found = [self._encoding.encode_ordinary(" " + w) if w else [] for w in words]
        return np.array([i for ids in found for i in ids], np.int32), np.array([len(ids) for ids in found])

    def encode_distinct(self, words: pa.Array) -> pa.ListArray:
        """Ids of each word."""
        found = [self._encode_some(words[at : at + 2000].to_pylist()) for at in range(0, len(words), 2000)]
        values, lengths = zip(*found, strict=True) if found else ([np.zeros(0, np.int32)], [np.zeros(0, np.int64)])
        return id_lists(np.concatenate(values), np.concatenate(lengths))


def word_keys(ids: np.ndarray, starts: np.ndarray, end_id: int) -> np.ndarray:
    """A 64-bit key of every word in one or more texts' ids; each end id is a word too."""
    first = np.flatnonzero(starts[ids] | (ids == end_id))
    if not len(first):
        return np.zeros(0, np.uint64)
    place = np.arange(len(ids)) - np.repeat(first, np.diff(np.r_[first, len(ids)]))
    values = mix(ids.astype(np.uint64) + np.uint64(1) + (place.astype(np.uint64) * _BASE))
    return mix(np.add.reduceat(values, first))


def _encoded(documents: DataFrame, rank_file: str, end_id: int) -> DataFrame:
    """``doc_id, held_out, chunk, ids``: ids of whole texts as 2-byte numbers, in chunks."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SpacedWordEncoder(rank_file, end_id)
        chunk, room = TaskContext.get().partitionId() << 32, CHUNK_IDS
        for batch in batches:
            for run in runs(batch["text"]):
                ids = encoder.encode(pc.ascii_lower(batch["text"][run]), end_id)
                chunks = []
                for n in pc.list_value_length(ids).to_pylist():
                    chunks.append(chunk)
                    room -= n
                    if room <= 0:
                        chunk, room = chunk + 1, CHUNK_IDS
                values = pa.py_buffer(ids.flatten().to_numpy().astype(np.uint16))
                cuts = pa.py_buffer(2 * ids.offsets.to_numpy())
                packed = pa.Array.from_buffers(pa.binary(), len(ids), [None, cuts, values])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][run], batch["held_out"][run], pa.array(chunks, pa.int64()), packed],
                    ["doc_id", "held_out", "chunk", "ids"],
                )

    return stored(
        documents.mapInArrow(encode, f"doc_id {kind}, held_out boolean, chunk bigint, ids binary"), "encoded-texts", "zstd"
    )


def _ids(column: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(b, np.uint16).astype(np.int32) for b in column]


def find_topics(texts: list[np.ndarray], size: int, topics: int = TOPICS, rounds: int = 25) -> np.ndarray:
    """Log chances of frequent ids in each topic, from a mixture fitted to whole texts.

    Returns an array by id and topic; ids outside the most frequent ones are 0 in all topics.
    """
    counts = np.bincount(np.concatenate(texts), minlength=size)
    common = np.argsort(-counts, kind="stable")[:SAMPLE_IDS]
    place = np.full(size, -1)
    place[common] = np.arange(len(common))
    rows = np.zeros((len(texts), len(common)), np.float32)
    for row, ids in zip(rows, texts, strict=True):
        own = place[ids]
        row += np.bincount(own[own >= 0], minlength=len(common))
    share = np.random.default_rng(7).dirichlet(np.full(topics, 0.3), len(texts)).astype(np.float32)
    for _ in range(rounds):
        sums = share.T @ rows + 0.05
        logs = np.log(sums / sums.sum(1, keepdims=True))
        fit = rows @ logs.T + np.log(share.mean(0) + 1e-6)
        fit -= fit.max(1, keepdims=True)
        share = np.exp(fit)
        share /= share.sum(1, keepdims=True)
    out = np.zeros((size, topics), np.float32)
    out[common] = logs.T
    return out


def _runs(ids: pd.Series) -> Iterator[list[np.ndarray]]:
    """Texts in runs of about IDS_AT_ONCE ids."""
    # Two bytes hold an id.
    for _, some in ids.groupby(ids.map(len).cumsum() // (2 * IDS_AT_ONCE), sort=False):
        yield _ids(some)


def count_by_topic(texts: DataFrame, outline: np.ndarray) -> np.ndarray:
    """How often each id occurs in all ``texts`` (``ids``) of each topic, by id and topic.

    A text belongs to the topic whose outline makes it most likely.
    """
    size, topics = outline.shape
    shared = texts.sparkSession.sparkContext.broadcast(outline)
    columns = [f"t{k}" for k in range(topics)]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(size * topics, np.int64)
        for batch in batches:
            for ids in _runs(batch["ids"]):
                joined, lengths = np.concatenate(ids), [len(i) for i in ids]
                fit = np.add.reduceat(shared.value.take(joined, 0), np.r_[0, np.cumsum(lengths)[:-1]])
                np.add.at(counts, joined * topics + np.repeat(fit.argmax(1), lengths), 1)
        by_id = counts.reshape(size, topics)
        seen = np.flatnonzero(by_id.any(1))
        yield pd.DataFrame(by_id[seen], columns=columns).assign(id=seen)

    counted = texts.select("ids").mapInPandas(count, ", ".join(f"{c} bigint" for c in columns) + ", id int")
    # At most one row per id of the vocabulary.
    sums = counted.groupBy("id").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    out = np.zeros((size, topics), np.int64)
    out[sums["id"]] = sums[columns]
    return out


def fit_attention(texts: DataFrame, weights: dict, tables: attention.Tables, end_id: int) -> tuple[dict, int]:
    """Fit attention weights to every window of all ``texts`` (``ids``); returns them and the number of windows.

    Each task goes on from the same weights over its own texts. The result is the mean of what the
    tasks found, by their numbers of windows.
    """
    shared = texts.sparkSession.sparkContext.broadcast((weights, tables.features, tables.chance, tables.kind))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start, *parts = shared.value
        rng, n = np.random.default_rng(7), 0

        def steps() -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
            nonlocal n
            for batch in batches:
                for ids in _runs(batch["ids"]):
                    cut = [attention.windows(i, end_id) for i in ids]
                    seen, following = (np.concatenate([c[i] for c in cut]) for i in (0, 1))
                    n += len(seen)
                    order = rng.permutation(len(seen))
                    for at in range(0, len(seen), STEP_WINDOWS):
                        some = order[at : at + STEP_WINDOWS]
                        yield seen[some], following[some], RATE * len(some) / STEP_WINDOWS

        found = attention.fit(attention.Tables(*parts), start, steps())
        values = np.concatenate([found[name].ravel() for name in start]).astype(float)
        # Whole numbers add up to the same sum in any order.
        yield pd.DataFrame({"place": np.arange(len(values)), "total": np.rint(values * n * 2**20).astype(np.int64), "n": n})

    fitted = texts.select("ids").mapInPandas(fit, "place int, total bigint, n bigint")
    # One row per weight.
    sums = fitted.groupBy("place").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).orderBy("place").toPandas()
    if sums.empty or not sums["n"].iloc[0]:
        return weights, 0
    means = (sums["total"] / sums["n"] / 2**20).to_numpy(np.float32)
    cuts = np.cumsum([w.size for w in weights.values()])[:-1]
    parts = np.split(means, cuts)
    return {name: part.reshape(w.shape) for (name, w), part in zip(weights.items(), parts, strict=True)}, int(sums["n"].iloc[0])


def score_texts(
    documents: DataFrame,
    held_out: str,
    rank_file: str,
    id_column: str = "doc_id",
    text: str = "text",
    end_id: int = 50256,
) -> DataFrame:
    """Score whole texts with a model that has seen only rows where ``held_out`` is false.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``. Tokens are
    words in ASCII lower case and one end per text. ``base_score`` is the log10 chance under
    add-one word counts; ``score`` that under the attention model. Null texts are empty; a null
    ``held_out`` counts as true. Without any training text the model has no counts to learn
    from, and every word is equally unlikely. Repeated rows are scored, and learned, each time.
    """
    rows = documents.select(
        F.col(id_column).alias("doc_id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(True)).alias("held_out")
    )
    spark = documents.sparkSession
    starts = word_starts(rank_file, end_id)
    size = len(starts)
    encoded = _encoded(rows, rank_file, end_id)
    learned = encoded.filter("not held_out")
    # About SAMPLE_TEXTS texts, chosen by a hash of their ids; only these reach the driver.
    share = SAMPLE_TEXTS / max(1, learned.count())
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)) + 1
    sample = learned.filter(chosen).select("ids").toPandas()
    sample_ids = _ids(sample["ids"]) or [np.array([end_id], np.int32)]
    outline = find_topics(sample_ids, size)
    for _ in range(TOPIC_ROUNDS):
        sums = count_by_topic(learned, outline) + 0.05
        outline = np.log(sums / sums.sum(0)).astype(np.float32)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Words per chunk, and over the task subword ids by topic and by what follows."""
        by_topic = np.zeros((TOPICS, size), np.int64)
        follows = np.zeros((size, 2), np.int64)
        chunk, keys, owners = None, [], []

        def words_of_chunk() -> pd.DataFrame:
            """A row per word and topic; words of held-out texts alone have a count of 0."""
            owner = np.repeat([o for o, _ in owners], [n for _, n in owners])
            words, at = np.unique(np.concatenate(keys), return_inverse=True)
            pairs, n = np.unique(at * (TOPICS + 1) + owner, return_counts=True)
            word, topic = pairs // (TOPICS + 1), pairs % (TOPICS + 1)
            n[topic == TOPICS] = 0
            # One row for a word that is only in held-out texts, none beside its other rows.
            needed = (topic < TOPICS) | ~np.isin(word, word[topic < TOPICS])
            found = {"topic": topic[needed] % TOPICS, "key": words[word[needed]].view(np.int64), "n": n[needed]}
            return pd.DataFrame({"chunk": chunk, "kind": _WORDS, **found})

        for batch in batches:
            for own, held, ids in zip(batch["chunk"], batch["held_out"], _ids(batch["ids"]), strict=True):
                if own != chunk and keys:
                    yield words_of_chunk()
                    keys, owners = [], []
                chunk = own
                topic = TOPICS if held else int(outline.take(ids, 0).sum(0).argmax())
                keys.append(word_keys(ids, starts, end_id))
                owners.append((topic, len(keys[-1])))
                if not held:
                    np.add.at(by_topic[topic], ids, 1)
                    goes_on = ~starts[ids[1:]] & (ids[1:] != end_id)
                    np.add.at(follows.reshape(-1), 2 * ids[:-1] + goes_on, 1)
        if keys:
            yield words_of_chunk()
        for kind, table in ((_IDS, by_topic), (_FOLLOWS, follows.T)):
            topic, ids = np.nonzero(table)
            yield pd.DataFrame({"chunk": -1, "kind": kind, "topic": topic, "key": ids, "n": table[topic, ids]})

    counted = encoded.select("chunk", "held_out", "ids").mapInPandas(
        count, "chunk bigint, kind int, topic int, key bigint, n bigint"
    )
    counted = stored(counted, "chunk-counts", "zstd")
    # At most one row per subword id and topic.
    seen_ids = counted.filter(F.col("kind") != _WORDS).groupBy("kind", "topic", "key").agg(F.sum("n").alias("n")).toPandas()
    by_topic, follows = np.zeros((TOPICS, size), np.int64), np.zeros((size, 2), np.int64)
    own, rest = (seen_ids[seen_ids["kind"] == k] for k in (_IDS, _FOLLOWS))
    by_topic[own["topic"], own["key"]] = own["n"]
    follows[rest["key"], rest["topic"]] = rest["n"]
    tables = attention.make_tables(by_topic, follows, starts, end_id)
    cut = [attention.windows(ids, end_id) for ids in sample_ids]
    seen, following = (np.concatenate([c[i] for c in cut]) for i in (0, 1))
    chosen = np.random.default_rng(7).permutation(len(seen))[:START_WINDOWS]
    weights, _ = fit_attention(learned, attention.train(tables, seen[chosen], following[chosen]), tables, end_id)

    columns = [f"t{k}" for k in range(TOPICS)]
    words = (
        counted.filter(F.col("kind") == _WORDS)
        .groupBy("key")
        .agg(
            *[F.sum(F.when(F.col("topic") == k, F.col("n")).otherwise(0)).alias(c) for k, c in enumerate(columns)],
            F.collect_set("chunk").alias("chunks"),
        )
        .withColumn("total", sum((F.col(c) for c in columns), F.lit(0)))
    )
    # A word that a chunk finds no counts for is in held-out texts alone.
    words = stored(words.filter("total > 0"), "word-counts", "zstd")
    facts = words.agg(
        F.count("key").alias("v"),
        F.count_if(F.col("total") == 1).alias("once"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns],
    ).first()
    sizes = np.array([facts[c] for c in columns], float)
    n = int(sizes.sum())
    per_word = (1 / np.maximum(sizes, 1)).astype(np.float32)
    least = float(np.log10(n + 1 * (facts["v"] + 1)))
    # Words seen once tell how often a word is new.
    spelled = min(0.5, max(1e-3, facts["once"] / n)) if n else 1.0
    per_chunk = words.select(F.explode("chunks").alias("chunk"), "key", *columns)
    model = spark.sparkContext.broadcast((weights, tables.features, tables.chance, tables.kind))

    def score(texts: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        w, *parts = model.value
        own = attention.Tables(*parts)
        keys = known["key"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        # Words without counts share a last row of zeros.
        keys = np.r_[keys[order], ~np.uint64(0)]
        by_topic = np.pad(known[columns].to_numpy(np.int32)[order], ((0, 1), (0, 0)))
        totals = by_topic.sum(1, dtype=np.int64)
        out = []
        # Two bytes hold an id.
        run = texts["ids"].map(len).cumsum() // (2 * IDS_AT_ONCE)
        for _, some in texts.groupby(run, sort=False):
            ids = _ids(some["ids"])
            joined = np.concatenate(ids)
            own_keys = word_keys(joined, starts, end_id)
            at_word = np.searchsorted(keys, own_keys)
            at_word[keys[at_word] != own_keys] = len(keys) - 1
            first = np.flatnonzero(starts[joined] | (joined == end_id))
            c = totals[at_word]
            chance, goes_on = (np.empty(len(joined), np.float32) for _ in range(2))
            whole, at = SHARED * c / max(n, 1), 0
            for now, more, mixture in attention.next_chances(w, own, ids, end_id):
                chance[at : at + len(now)], goes_on[at : at + len(now)] = now, more
                a, b = np.searchsorted(first, [at, at + len(now)])
                mixture = mixture[first[a:b] - at]
                share = np.einsum("ij,ij->i", mixture, by_topic[at_word[a:b]] * per_word)
                whole[a:b] += (1 - SHARED) * share / np.maximum(mixture.sum(1), 1e-20)
                at += len(now)
            logs = attention.log10_words(chance, goes_on, first, whole, spelled)
            # Each text ends with its end id, so word sums split at the texts' first words.
            begins = np.searchsorted(first, np.r_[0, np.cumsum([len(i) for i in ids])[:-1]])
            out.append(
                pd.DataFrame(
                    {
                        "doc_id": some["doc_id"].array,
                        "held_out": some["held_out"].array,
                        "n_tokens": np.diff(np.r_[begins, len(first)]),
                        "n_known": np.add.reduceat((c > 0).astype(np.int64), begins),
                        "train_tokens": n,
                        "base_score": np.add.reduceat(np.log10(c + 1) - least, begins),
                        "score": np.add.reduceat(logs, begins),
                    }
                )
            )
        return pd.concat(out)

    kind = encoded.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    )
    return encoded.groupBy("chunk").cogroup(per_chunk.groupBy("chunk")).applyInPandas(score, schema)


def document_scores(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Language-model scores of all stored documents; a seventh of them is held out of training."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    held = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return score_texts(documents.withColumn("held_out", held), "held_out", file)
