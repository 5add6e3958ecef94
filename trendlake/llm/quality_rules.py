"""Document quality rules: one table of thresholds, compiled into one Spark projection.

Every measure is a built-in column expression over a text's words, symbols and lines, so the
whole rule set runs inside a single scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm.columns import free_name, let, window_hashes, words
from trendlake.sources.lake import read_table

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
STOP_WORDS_FROM = 30

#: Languages that STOP_WORDS covers.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for on was with as be by this are or at from "
    "de la le les des et en un une du que qui dans pour par sur est au pas avec "
    "der die das und den von zu mit sich ist im dem nicht ein eine auf für "
    "el los las y del se por con una para su al lo como es no"
).split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``low <= measure <= high``; an open end is None."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


#: Measures a base check uses: too short, or mostly repeated wording.
BASE_RULES = (
    Rule("enough_words", "n_words", low=10),
    Rule("few_repeated_words", "repeat_word_pct", high=20),
)

RULES = (
    Rule("word_length", "mean_word_chars", low=2, high=15),
    Rule("few_symbols", "symbols_per_word", high=0.25),
    Rule("has_stop_words", "stop_word_share", low=0.02),
    Rule("few_repeated_lines", "dup_line_share", high=0.5),
)


def _repeated_words(w: Column) -> Column:
    """Words covered by a window of REPEAT_WINDOW words found at least twice in the text."""

    def covered(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated_starts(p: Column) -> Column:
            found = F.filter(
                p,
                lambda x, k: (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"]),
            )
            return F.sort_array(F.transform(found, lambda x: x["i"]))

        def total(starts: Column) -> Column:
            steps = F.transform(
                starts,
                lambda s, k: F.least(
                    F.lit(REPEAT_WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(REPEAT_WINDOW))
                ),
            )
            return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(pairs, lambda p: let(repeated_starts(p), total))
        )

    return F.when(F.size(w) < REPEAT_WINDOW, F.lit(0)).otherwise(let(window_hashes(w, REPEAT_WINDOW), covered))


def _counts(text: Column) -> Column:
    """One struct of every count that the rules use."""

    def of(w: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\r\f\x0b"))) > 0)
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
            let(
                lines,
                lambda x: F.struct(
                    F.size(x).cast("long").alias("all"), F.size(F.array_distinct(x)).cast("long").alias("distinct")
                ),
            ).alias("lines"),
        )

    return let(words(text), of)


def _has_stop_word_list(text: Column, language: Column) -> Column:
    """Whether a text's language is one whose stop words are known.

    Without a stated language, a text counts as such if most of its letters are Latin.
    """
    code = F.lower(F.substring_index(F.translate(language, "_", "-"), "-", 1))
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    latin = F.length(F.regexp_replace(text, r"\P{IsLatin}+", ""))
    return F.coalesce(code.isin(*STOP_WORD_LANGUAGES), 2 * latin >= letters)


def _measures(c: Column, text: Column, language: Column) -> dict[str, Column]:
    n = F.greatest(c["n_words"], F.lit(1))
    return {
        "n_words": c["n_words"],
        "repeat_word_pct": 100 * c["n_repeat_words"] / n,
        "mean_word_chars": c["word_chars"] / n,
        "symbols_per_word": c["n_symbols"] / n,
        # Null, which breaks no rule, where too few words or an unlisted language say nothing.
        "stop_word_share": F.when(
            (c["n_words"] >= STOP_WORDS_FROM) & _has_stop_word_list(text, language), c["n_stop_words"] / n
        ),
        "dup_line_share": (c["lines"]["all"] - c["lines"]["distinct"]) / F.greatest(c["lines"]["all"], F.lit(1)),
    }


def _failures(rules: Sequence[Rule], measures: dict[str, Column]) -> Column:
    """Names of the rules a text breaks, in table order."""
    broken = []
    for r in rules:
        m = measures[r.measure]
        bad = F.lit(False)
        if r.low is not None:
            bad = bad | (m < r.low)
        if r.high is not None:
            bad = bad | (m > r.high)
        broken.append(F.when(bad, F.lit(r.name)))
    return F.array_compact(F.array(*broken))


def judge(
    documents: DataFrame,
    text: str = "text",
    language: str | None = None,
    base_rules: Sequence[Rule] = BASE_RULES,
    rules: Sequence[Rule] = RULES,
    into: str = "quality",
) -> DataFrame:
    """Add a struct column ``into`` with the text's counts, the rules it breaks and ``kept``.

    Null and blank texts have no words and so break ``enough_words``. All rows and columns are
    kept; a column already named ``into`` is replaced. A text of any length is judged whole.
    ``language`` names a column of language codes. Stop words are expected only of languages that
    have a list; where the code is null or no column is given, of texts in Latin letters.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    code = F.col(language) if language else F.lit(None).cast("string")

    def verdict(c: Column) -> Column:
        m = _measures(c, body, code)
        base = _failures(base_rules, m)
        return let(
            F.struct(base.alias("base"), _failures(rules, m).alias("rest")),
            lambda f: F.struct(
                c["n_words"].alias("n_words"),
                c["word_chars"].alias("word_chars"),
                c["n_symbols"].alias("n_symbols"),
                (c["lines"]["all"] - c["lines"]["distinct"]).alias("n_dup_lines"),
                c["n_repeat_words"].alias("n_repeat_words"),
                (F.size(f["base"]) > 0).alias("base_failed"),
                (F.size(f["base"]) + F.size(f["rest"]) == 0).alias("kept"),
                F.concat(f["base"], f["rest"]).alias("broken_rules"),
            ),
        )

    return documents.withColumn(into, let(_counts(body), verdict))


def keep_good(documents: DataFrame, text: str = "text", language: str | None = None) -> DataFrame:
    """The documents that break no rule, with their columns unchanged."""
    name = free_name(documents.columns, "quality")
    return judge(documents, text, language, into=name).filter(F.col(name)["kept"]).drop(name)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every stored document."""
    documents = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    return judge(documents, language="lang").select("doc_id", "quality.*")
