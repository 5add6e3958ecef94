"""Benchmark decontamination by templates: find documents that repeat a benchmark question,
also with its numbers, names or units changed.

Texts become templates: numbers, names and units turn into typed placeholders. A document
holds a question when most of the question's template windows occur in it and the slots agree:
wherever the question repeats a value, the document repeats one value too. Matched windows carry
their words, so texts are read once and never shuffled. Everything is column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlake.llm.columns import let, stored, window_hashes, words
from trendlake.sources.lake import read_table

WINDOW_WORDS = 5
SHARE = 0.8
#: Up to this many question windows are broadcast (24 bytes each); more are joined by shuffle.
BROADCAST_WINDOWS = 500_000

UNITS = (
    "mm cm m km g kg mg t l ml s min h hours hour minutes minute seconds second days day weeks "
    "week months month years year miles mile feet foot inches inch pounds pound ounces dollars "
    "dollar euros euro cents percent degrees meters metres kilometers kilometres litres liters"
).split()

#: Words that often start a sentence. Any other capitalised word there counts as a name.
SENTENCE_STARTS = (
    "a after all an and are as at before but by calculate can do does during each every find for from given "
    "he how if in is it let many most my next no now of on once one our she since so some suppose that the "
    "their then there these they this to two under we what when where which while who why with you your"
).split()

PLACEHOLDERS = ("<number>", "<name>", "<unit>")
NUMBER = r"^[(\[$€£+-]*\d[\d.,:/]*\d*%?[)\].,;:!?]*$"
_EDGES = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


def _template(w: Column) -> Column:
    """One template token per word: a placeholder, or the word in lower case.

    A name is a capitalised word, unless it is a usual start of a sentence; a unit follows a number.
    """

    def token(x: Column, i: Column) -> Column:
        before = F.get(w, i - 1)
        capital = x.between("A", "[") | x.between("À", "ß")
        inside = (i > 0) & ~F.right(before, F.lit(1)).isin(list(".!?:|;"))
        digit_before = (i > 0) & F.right(before, F.lit(1)).between("0", "9")
        return (
            F.when((x < "A") & x.rlike(NUMBER), F.lit("<number>"))
            .when(capital & (inside | ~F.lower(F.regexp_replace(x, _EDGES, "")).isin(SENTENCE_STARTS)), F.lit("<name>"))
            .when(digit_before & F.regexp_replace(x, _EDGES, "").isin(UNITS), F.lit("<unit>"))
            .otherwise(F.lower(x))
        )

    return F.transform(w, token)


def _windows(w: Column, size: int) -> Column:
    """Hashes of a text's windows. Those of questions too short for a template are of plain words."""
    tokens = _template(w) if size == WINDOW_WORDS else F.transform(w, lambda x: F.lower(F.regexp_replace(x, _EDGES, "")))
    return let(tokens, lambda t: window_hashes(t, size))


def _slots(w: Column, template: Column) -> Column:
    """Where a question has placeholders, and for each the first place with the same value."""
    values = F.transform(template, lambda t, i: F.when(t.isin(*PLACEHOLDERS), F.regexp_replace(F.get(w, i), _EDGES, "")))
    return let(
        values,
        lambda v: F.filter(
            F.transform(v, lambda x, i: F.struct(i.alias("at"), F.array_position(v, x).alias("same"))),
            lambda s: s["same"].isNotNull(),
        ),
    )


def _consistent(slots: Column, windows: Column) -> Column:
    """Whether each value in the question's slots stands for one value in the document's windows."""

    def values(window: Column) -> Column:
        inside = F.filter(slots, lambda s: s["at"].between(window["at"], window["at"] + F.size(window["words"]) - 1))
        return F.transform(
            inside,
            lambda s: F.struct(
                s["same"].alias("item"), F.regexp_replace(F.get(window["words"], s["at"] - window["at"]), _EDGES, "").alias("doc")
            ),
        )

    return let(
        F.array_distinct(F.flatten(F.transform(windows, values))),
        lambda s: F.size(s) == F.size(F.array_distinct(F.transform(s, lambda x: x["item"]))),
    )


def _alignments(likely: DataFrame, places: DataFrame, share: float) -> DataFrame:
    """``doc_id, item, share, windows``: the matched windows of each place where a question may stand.

    A copy's words may have moved by up to half the question's length through edits. So places
    are grouped in overlapping stretches of that reach, and the best place of each stretch that
    holds enough of the question counts, as does every place that holds enough by itself. Where
    the parts of a question lie further apart, the place where most of them first occur counts.
    """
    pair = ["doc_id", "item"]
    hits = (
        likely.select(*pair, "share", "n_places", F.explode("hits").alias("hit"))
        .select(*pair, "share", "n_places", "hit.*")
        .join(places, ["item", "window"])
        .withColumn("shift", F.col("pos") - F.col("at"))
    )
    first = hits.groupBy(*pair, "window").agg(F.min("shift").alias("shift"))
    first = first.groupBy(*pair).agg(F.mode("shift", True).alias("shift"))
    enough = F.col("n_places") * share
    whole = hits.groupBy(*pair, "shift", "n_places").agg(F.count_distinct("at").alias("n")).filter(F.col("n") >= enough)
    reach = F.greatest(F.floor(F.col("n_places") / 2), F.lit(1))
    stretch = F.floor(F.col("shift") / reach)
    near = (
        hits.withColumn("stretch", F.explode(F.array(stretch, stretch - 1)))
        .groupBy(*pair, "stretch", "n_places")
        .agg(
            F.size(F.collect_set("at")).alias("n_at"),
            F.size(F.collect_set("pos")).alias("n_pos"),
            F.mode("shift", True).alias("shift"),
        )
        .filter(F.least("n_at", "n_pos") >= enough)
    )
    shifts = first.union(whole.select(*pair, "shift")).union(near.select(*pair, "shift")).distinct()
    aligned = hits.join(shifts, [*pair, "shift"]).groupBy(*pair, "share", "shift")
    return aligned.agg(F.collect_set(F.struct("at", "words")).alias("windows"))


def find_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
    share: float = SHARE,
) -> DataFrame:
    """``doc_id, item_ids, shares`` for each document that holds a benchmark question.

    Questions with equal templates that also repeat their values in the same places are reported
    by their smallest id. Questions without words are skipped; those shorter than a window must
    occur word for word. Rows that share a document id are judged together;
    documents with a null id are not judged.
    """
    items = (
        benchmark.select(F.col(item_column).alias("item_id"), words(F.col(item_text)).alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("template", let(F.col("words"), _template))
        .groupBy("template", _slots(F.col("words"), F.col("template")).alias("slots"))
        .agg(F.min("item_id").alias("item_id"), F.min("words").alias("words"))
        .groupBy("template")
        .agg(F.collect_list(F.struct("item_id", "slots")).alias("questions"), F.min("words").alias("words"))
        .withColumn("item", F.xxhash64("template"))
    )
    items = stored(items, "benchmark-templates")
    lengths = [r["n"] for r in items.select(F.least(F.size("template"), F.lit(WINDOW_WORDS)).alias("n")).distinct().collect()]
    places = None
    for n in lengths or [WINDOW_WORDS]:
        some = items.filter(F.least(F.size("template"), F.lit(WINDOW_WORDS)) == n)
        found = some.select("item", F.posexplode(_windows(F.col("words"), n)).alias("at", "window"))
        places = found if places is None else places.union(found)
    places = stored(places, "benchmark-windows")
    sizes = places.groupBy("item").agg(F.count_distinct("window").alias("n_windows"), F.count("*").alias("n_places"))
    windows = places.select("item", "window").distinct()
    small = places.count() <= BROADCAST_WINDOWS

    docs = documents.select(F.col(id_column).alias("doc_id"), words(F.col(text)).alias("all")).filter("doc_id is not null")
    seen = None
    for n in lengths or [WINDOW_WORDS]:
        found = docs.select("doc_id", "all", F.posexplode(_windows(F.col("all"), n)).alias("pos", "window"))
        own = F.slice("all", F.col("pos") + 1, n).alias("words")
        if small:  # the words of a window are cut out once it has matched
            found = found.join(F.broadcast(windows), "window").select("doc_id", "item", "window", "pos", own)
        else:
            found = found.select("doc_id", "window", "pos", own).join(windows, "window").select("doc_id", "item", "window", "pos", "words")
        seen = found if seen is None else seen.union(found)
    likely = (
        seen.groupBy("doc_id", "item")
        .agg(F.collect_set(F.struct("window", "pos", "words")).alias("hits"))
        # Each question window counts once, however often a document repeats it.
        .withColumn("n_matched", F.size(F.array_distinct(F.transform("hits", lambda h: h["window"]))))
        .join(F.broadcast(sizes) if small else sizes, "item")
        .withColumn("share", F.col("n_matched") / F.col("n_windows"))
        .filter(F.col("share") >= share)
        .select("doc_id", "item", "share", "n_places", "hits")
    )
    held = stored(_alignments(stored(likely, "benchmark-hits"), places, share), "benchmark-matches")
    agreeing = F.filter("questions", lambda q: _consistent(q["slots"], F.col("windows")))
    return (
        held.join(items.select("item", "questions"), "item")
        .select("doc_id", "share", F.explode(agreeing).alias("question"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(F.struct("question.item_id", "share"))).alias("items"))
        .select("doc_id", F.col("items.item_id").alias("item_ids"), F.col("items.share").alias("shares"))
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents that hold no benchmark question, with their columns unchanged."""
    found = stored(find_contaminated(documents, benchmark, id_column, text).select("doc_id"), "contaminated")
    return documents.join(found, documents[id_column] == found["doc_id"], "left_anti")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents that hold a stored benchmark question, with the questions' ids."""
    return find_contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
