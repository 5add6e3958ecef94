"""Words that are probably misspellings of a more frequent one.

Two words are near if one inserted, deleted or replaced character turns one into the other. The
shorter word of such a pair gives two disjoint chunks, its halves, and the other word gives all its
pieces of that length with their places. One edit leaves a half unbroken and moves it by one
place at most, so every near pair shares a chunk at a place that differs by zero or one. A join on
chunk and place finds these pairs, and an edit distance confirms them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.llm.columns import stored

LETTER = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
MIN_CHARS = 6
MIN_COUNT = 5
#: How many times as frequent as a word its usual form must be.
FORM_RATIO = 5


def count_words(documents: DataFrame, text: str = "text", min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word, n`` for the runs of letters in all texts, with A-Z in lower case.

    Shorter and rarer words are left out. Null and empty texts have no words, and repeated rows
    count each time.
    """
    runs = F.explode(F.regexp_extract_all(F.col(text), F.lit(f"{LETTER}{{{min_chars},}}"), 0))
    spelled = documents.select(runs.alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    words = spelled.groupBy(F.translate("run", UPPER, LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return words.filter(F.col("n") >= min_count)


def _half(length: Column) -> Column:
    return F.floor(length / 2).cast("int")


def _chunks(words: DataFrame) -> DataFrame:
    """Both halves of each word, at their places and one place later."""
    half = _half(F.length("word"))
    return (
        words.select("word", "n", half.alias("size"), F.explode(F.array(F.lit(0), half)).alias("start"))
        .select("word", "n", F.substr("word", F.col("start") + 1, F.col("size")).alias("chunk"), "start")
        .select("word", "n", "chunk", F.explode(F.array(F.col("start"), F.col("start") + 1)).alias("place"))
    )


def _pieces(words: DataFrame) -> DataFrame:
    """All pieces of each word that are as long as half a word of its length or one less."""
    length = F.length("word")
    sizes = F.array_distinct(F.array(_half(length), _half(length - 1)))
    return (
        words.select("word", "n", F.explode(sizes).alias("size"))
        .select("*", F.explode(F.sequence(F.lit(0), length - F.col("size"))).alias("place"))
        .select("word", "n", F.substr("word", F.col("place") + 1, F.col("size")).alias("chunk"), "place")
    )


def near_pairs(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for each word and each of its near words, possibly repeated.

    ``words`` has distinct words of at least two characters, and their counts ``n``.
    """
    a, b = _chunks(words).alias("a"), _pieces(words).alias("b")
    grows = F.length("b.word") - F.length("a.word")
    once = (grows == 1) | (grows == 0) & (F.col("a.word") < F.col("b.word"))
    same_chunk = (F.col("a.chunk") == F.col("b.chunk")) & (F.col("a.place") == F.col("b.place"))
    found = a.join(b, same_chunk & once & (F.levenshtein("a.word", "b.word", 1) == 1))

    def side(x: str, y: str) -> Column:
        return F.struct(
            F.col(f"{x}.word").alias("word"), F.col(f"{x}.n").alias("n"),
            F.col(f"{y}.word").alias("near"), F.col(f"{y}.n").alias("near_n"),
        )

    return found.select(F.inline(F.array(side("a", "b"), side("b", "a"))))


def _roots(forms: DataFrame, most: int, least: int, ratio: float) -> DataFrame:
    """``word, root`` for each word that has a form, following forms to the last one.

    Each form is ``ratio`` times as frequent as the one before it, which bounds their number. A
    join doubles the number of forms that a word has been followed through.
    """
    roots, followed = stored(forms.select("word", F.col("form").alias("root")), "word-roots"), 1
    while least * ratio ** (followed + 1) <= most:
        later = roots.select(F.col("word").alias("root"), F.col("root").alias("later"))
        roots = stored(roots.join(later, "root", "left").select("word", F.coalesce("later", "root").alias("root")), "word-roots")
        followed *= 2
    return roots


def group_variants(words: DataFrame, ratio: float = FORM_RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for counted words.

    ``form`` is the most frequent near word (the first by code points among equals) if it is at
    least ``ratio`` times as frequent as the word, else null; ``root`` is the last form of the
    chain. ``ratio`` must exceed 1. An empty table gives an empty one.
    """
    if ratio <= 1:
        raise ValueError("ratio must exceed 1, or forms could lead in a circle")
    words = stored(words.select("word", "n"), "words")
    best = near_pairs(words).groupBy("word", "n").agg(
        F.count_distinct("near").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best")
    )
    usual = -F.col("best")["col1"] >= ratio * F.col("n")
    near = stored(
        best.select(
            "word", "n_near", F.when(usual, F.col("best")["near"]).alias("form"), F.when(usual, -F.col("best")["col1"]).alias("form_n")
        ),
        "near-words",
    )
    counts = words.agg(F.max("n").alias("most"), F.min("n").alias("least")).first()
    roots = _roots(near.filter("form is not null"), counts["most"] or 0, counts["least"] or 1, ratio)
    return (
        words.join(near, "word", "left")
        .join(roots, "word", "left")
        .select(
            "word", "form", F.coalesce("root", "word").alias("root"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n",
        )
    )


def document_variants(documents: DataFrame, text: str = "text") -> DataFrame:
    """Spelling variants among the words of all texts."""
    return group_variants(count_words(documents, text))
