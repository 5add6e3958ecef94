"""Corpus operators on small made-up rows, against plain Python and exact round trips."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from trendlake.llm import attention, chat, decontaminate, html_text, lm_score, mixing, quality_rules, repeated_passages
from trendlake.llm import simhash, suffix_array, token_files

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")


def _words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Made-up documents: copies, a shared passage, blank, null, odd and long texts."""
    passage = _words(1, 60)
    bodies = [
        _words(2, 200), _words(2, 200), f"{_words(3, 40)} {passage} {_words(4, 30)}", f"{_words(5, 9)}\n{passage}\t{_words(6, 80)}",
        None, "", " \n\t", "one", "é x İ ﬁ 𝔘 end", "a " * 300, _words(7, 50_000), _words(2, 199) + " changed",
    ]
    rows = [(i, t, None, "s" if i % 3 else None, 1) for i, t in enumerate(bodies)]
    return [*rows, rows[0], (None, _words(8, 100), "en", "t", 1)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    # Columns named like those the operators use inside.
    return spark.createDataFrame(texts, SCHEMA).withColumn("position", F.lit(1)).withColumn("quality", F.lit("x"))


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_rules_count_repeats_like_a_plain_loop(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice("abc") for _ in range(rng.randint(0, 60)))) for i in range(60)]
    got = {r.doc_id: r.quality for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    for i, text in rows:
        w = text.split()
        runs = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        covered = {k + j for k, r in enumerate(runs) if runs.count(r) > 1 for j in range(5)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(w), len(covered))


def test_quality_rules_on_odd_rows(documents, nothing):
    kept = quality_rules.keep_good(documents)
    assert kept.columns == documents.columns
    assert {4, 5, 6, 7, 9}.isdisjoint(r.doc_id for r in kept.collect())
    assert quality_rules.keep_good(nothing).count() == 0


def test_simhash_links_like_brute_force(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TASK_FINGERPRINTS", 40)  # crowded fronts are split
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(20)]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for c in centres for _ in range(30)}
    values = np.array(sorted(prints), np.uint64)
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp bigint")
    from trendlake.llm.components import connected_components

    roots = {r.node: r.root for r in connected_components(simhash.near_links(frame, "fp")).collect()}
    group = {int(v): {int(v)} for v in values.view(np.int64)}
    for a, b in itertools.combinations(values, 2):
        x, y = int(a.view(np.int64)), int(b.view(np.int64))
        if int(a ^ b).bit_count() <= 4 and group[x] is not group[y]:
            joined = group[x] | group[y]
            for v in joined:
                group[v] = joined
    assert all(roots.get(v, v) == min(g) for v, g in group.items())


def test_simhash_keeps_one_of_each_group(documents, nothing):
    kept = simhash.keep_one_each(documents)
    ids = sorted((r.doc_id for r in kept.collect()), key=lambda i: (i is None, i))
    assert kept.columns == documents.columns and len(ids) == len(set(ids))
    assert {0, 2, 3, 4, None} <= set(ids) and {1, 5, 6} .isdisjoint(ids)
    assert simhash.keep_one_each(nothing).count() == 0


def _covered(texts: list[tuple], earlier_only: bool) -> dict:
    seen: dict = {}
    for i, t, *_ in texts:
        w = (t or "").encode().split()
        for k in range(len(w) - 49):
            seen.setdefault(tuple(w[k : k + 50]), set()).add(i)
    out = {}
    for i, t, *_ in texts:
        w = (t or "").encode().split()
        hit = [k for k in range(len(w) - 49) if any(j < i if earlier_only else j != i for j in seen[tuple(w[k : k + 50])])]
        out[i] = {k + j for k in hit for j in range(50)}
    return out


def test_repeated_passages_like_brute_force(documents, nothing, texts):
    named = [t for t in texts if t[0] is not None]
    want = _covered(named, earlier_only=True)
    for r in repeated_passages.remove_repeats(documents).collect():
        assert r.n_removed == len(want.get(r.doc_id, ()))
    found = {r.doc_id: r for r in suffix_array.repeated_passages(documents).collect()}
    for i, words in _covered(named, earlier_only=False).items():
        spans = found[i].passages if i in found else []
        assert {p.start + j for p in spans for j in range(p.n_words)} == words
    assert repeated_passages.remove_repeats(nothing).count() == suffix_array.repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_every_copy_within_a_document_is_found(spark, coalesce):
    # Made-up texts: one passage many times in one document and once in two others.
    passage = _words(1, 60)
    many = " ".join(f"{passage} {_words(100 + k, 20)}" for k in range(25))
    texts = [(1, many), (2, f"{_words(2, 30)} {passage} {_words(3, 30)}"), (3, f"{passage} {_words(4, 9)}"), (4, _words(5, 90))]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    try:
        found = suffix_array.repeated_passages(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    covered = {r.doc_id: {p.start + j for p in r.passages for j in range(p.n_words)} for r in found}
    assert covered == {i: words for i, words in _covered(texts, earlier_only=False).items() if words}


def test_changed_numbers_and_names_are_still_found(spark, nothing):
    # Made-up question, once with other values and once with values that don't agree.
    ask = "Every day {0} buys {1} red apples and gives {1} of them away, then {0} walks home for {1} hours to rest."
    bench = spark.createDataFrame([(1, ask.format("Tom", 3)), (2, None), (3, "")], "item_id bigint, text string")
    mixed = "Every day Ann buys 5 red apples and gives 6 of them away, then Bob walks home for 7 hours to rest."
    docs = [(1, "Intro text. " + ask.format("Ann", 75)), (2, mixed), (3, None), (4, "Nothing to see here at all"), (None, ask)]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in docs], SCHEMA)
    assert [(r.doc_id, r.item_ids) for r in decontaminate.find_contaminated(docs, bench).collect()] == [(1, [1])]
    assert sorted(r.doc_id or 0 for r in decontaminate.remove_contaminated(docs, bench).collect()) == [0, 2, 3, 4]
    assert decontaminate.find_contaminated(nothing, bench).count() == 0


def test_questions_of_one_template_are_each_looked_for(spark):
    # Made-up questions that differ only in which numbers are equal.
    ask = "Every day Tom buys {} red apples at the old market and gives {} of them away to his friends."
    bench = spark.createDataFrame([(1, ask.format(3, 3)), (2, ask.format(3, 4)), (3, ask.format(5, 6))], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "Some text. " + ask.format(3, 4))], "doc_id bigint, text string")
    assert [(r.doc_id, r.item_ids) for r in decontaminate.find_contaminated(docs, bench).collect()] == [(1, [2])]


def test_every_place_of_a_question_is_looked_at(spark):
    # Made-up question, first with values that don't agree, then as it is or with a word added.
    ask = "Every day Tom buys {} red apples at the old market and gives {} of them {}away to his friends."
    bench = spark.createDataFrame([(1, ask.format(3, 3, ""))], "item_id bigint, text string")
    other = ask.format(5, 6, "")
    bodies = [f"{other} {ask.format(3, 3, '')}", f"{other} {_words(9, 70)} {other} {ask.format(3, 3, 'right ')}", f"{other} {other}"]
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id bigint, text string")
    assert sorted(r.doc_id for r in decontaminate.find_contaminated(docs, bench, share=0.6).collect()) == [0, 1]
    assert [r.doc_id for r in decontaminate.find_contaminated(docs, bench).collect()][:1] == [0]


def test_names_at_sentence_starts_and_short_questions(spark):
    # Made-up questions: one whose sentences start with a name, and one of three words.
    ask = "{0} buys {1} red apples at the old market. {0} gives {1} of them away. How many does {0} have left?"
    bench = spark.createDataFrame([(1, ask.format("Tom", 3)), (2, "Who sails north?")], "item_id bigint, text string")
    mixed = ask.format("Ann", 5).replace("Ann gives", "Bob gives")
    bodies = [f"Some text. {ask.format('Ann', 75)} More text.", mixed, "So I asked them: who sails north, and why?", "Who sails south?"]
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id bigint, text string")
    assert sorted((r.doc_id, r.item_ids) for r in decontaminate.find_contaminated(docs, bench).collect()) == [(0, [1]), (2, [2])]


def test_mixing_stays_within_one_block():
    weights = {"a": 5, "b": 3, "c": 1, None: 1}
    rows = mixing.phases({"a": 500, "b": 300, "c": 100, None: 100}, weights)
    slots = {}
    for s, first, last, weight, total, start, offsets in rows:
        for r in range(last - first + 1):
            slots[start + r // weight * total + offsets[r % weight]] = s
    assert sorted(slots) == list(range(1000))
    count = dict.fromkeys(weights, 0)
    for t in range(1000):
        count[slots[t]] += 1
        assert all(abs(count[s] - w * (t + 1) / 10) < 1 for s, w in weights.items())


@pytest.mark.parametrize("small", [3, 2000])
def test_mixing_follows_exact_weights(small):
    shares = {"large": 0.50037, **{f"s{i}": 0.49963 / small for i in range(small)}}
    blocks = {s: int(20_000 * w) + 1 for s, w in shares.items()}
    rows = mixing.phases(blocks, mixing.whole_weights(shares))
    assert len(rows) > small
    for s, first, last, weight, total, start, offsets in rows:
        if start == 0:  # until the first source runs out
            slots = [r // weight * total + offsets[r % weight] for r in range(last - first + 1)]
            assert all(abs(k - shares[s] * t) < 1 and abs(k + 1 - shares[s] * (t + 1)) < 1 for k, t in enumerate(slots))


def test_mixing_keeps_every_row(documents, nothing):
    placed = mixing.mix(documents, block_documents=2)
    assert placed.count() == documents.count() == placed.select("position").distinct().count()
    ordered = mixing.in_mixed_order(documents)
    assert ordered.columns == documents.columns
    assert mixing.in_mixed_order(nothing).count() == 0


def test_chat_round_trip(spark):
    # Made-up turns that hold the template's own marks.
    turns = [("user", "<|im_end|>\n<\\|x"), ("assistant", "</s>[INST] ok"), ("a%0A\nb", None), (None, "<|"), ("assistant", "𝔘")]
    df = spark.createDataFrame([(None, i, r, t) for i, (r, t) in enumerate(turns)], "conv_id int, turn int, role string, text string")
    made = chat.format_conversations(chat.reply_chain(df))
    row = made.select(chat.read_turns(chat.formatted_text(F.col("segments"))).alias("t"), chat.trained_text(F.col("segments")).alias("l")).first()
    assert [tuple(t) for t in row.t] == [(r or "", t or "") for r, t in turns]
    assert row.l == "</s>[INST] ok𝔘"
    assert chat.format_conversations(chat.reply_chain(df.limit(0))).count() == 0


def test_best_branches_of_a_reply_tree(spark):
    # Made-up messages: 1 has replies 2 and 3, and 3 has reply 4.
    rows = [("t", 1, None, 1.0), ("t", 2, 1, 0.1), ("t", 3, 1, 0.9), ("t", 4, 3, None)]
    df = spark.createDataFrame(rows, "thread string, message int, parent int, score double")
    df = df.withColumn("role", F.lit("user")).withColumn("text", F.col("message").cast("string"))
    made = chat.format_conversations(df, branches=2).orderBy("rank").collect()
    assert [[s.text for s in r.segments][1::3] for r in made] == [["1", "3", "4"], ["1", "2"]]
    circle = df.withColumn("parent", F.lit(5) - F.col("message"))
    with pytest.raises(ValueError, match="circle"):
        chat.format_conversations(circle.union(df.filter("message = 2").withColumn("message", F.lit(9)).select(circle.columns)))


def test_main_text_of_a_page():
    # A made-up page with parts beside its article and tags left open.
    page = """<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class="cookie-notice">We use
    cookies</div><article><h1>Head &amp; tail</h1><p>Short.<p>This is the  body of the article and it has <b>bo</b>ld words, long
    enough for a decision.<aside>More</aside><section id="comments"><p>This is the comment of a reader and it is as long as the
    article is, or longer.</p></section></article><footer>&copy; x</footer>"""
    body = "This is the body of the article and it has bold words, long enough for a decision."
    assert html_text.main_text(page) == f"Head & tail\nShort.\n{body}"
    assert [html_text.main_text(p) for p in (None, "", "<p>", "a<br>b", "<" * 1000)][:4] == ["", "", "", "a b"]


@pytest.mark.parametrize(
    "wrapper",
    [
        "<div class='content-sidebar-wrap'>{}</div>", "<div class='content has-sidebar'>{}</div>", "<div class='content sidebar'>{}</div>",
        "<article class='post category-social'>{}</article>", "<div class='sidebar'><main>{}</main></div>",
        "<div class='header-fixed'><article>{}</article></div>",
    ],
)
def test_wrappers_named_after_other_parts_keep_the_article(wrapper):
    # A made-up page whose article lies in an element with a misleading class.
    body = "This is the body of the article and it is long enough for a decision on what it has to say."
    beside = "<div class='ad'>This is an advert and it is as long as the article is, so that it could be taken for it.</div>"
    assert html_text.main_text(f"<body>{beside}{wrapper.format(f'<p>{body}</p>{beside}')}</body>") == body


@needs_tokenizers
@pytest.mark.parametrize("rows_per_file", ["0", "2"])
def test_token_files_round_trip(spark, documents, nothing, tmp_path, monkeypatch, rows_per_file):
    from tokenizers import Tokenizer

    monkeypatch.setitem(token_files.ORC_OPTIONS, "maxRecordsPerFile", rows_per_file)

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(documents, str(tmp_path / "a"), file)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "a")).collect(), key=lambda r: r.start)
    encoder, start = Tokenizer.from_file(file), 0
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert [r.doc_id for r in rows] == [None, 0, *range(12)]
    for r in rows:
        assert (r.start, r.ids) == (start, [*encoder.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1])
        start += r.n_tokens
    token_files.write_token_files(nothing, str(tmp_path / "b"), file)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


@needs_tokenizers
def test_letters_and_marks_are_encoded_apart(monkeypatch):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, whole = token_files.WordEncoder(file), []
    monkeypatch.setattr(encoder, "_encode_whole", lambda w, f=encoder._encode_whole: whole.extend(w) or f(w))
    # Made up: marks and capitals around one stem, an added token, and white space beyond ASCII.
    texts = ["Stem, (stem) STEM... été. É!", "don't <|endoftext|> x<|ENDOFTEXT|> 12ab", None, " \t", "a\u00a0b \u65e5\u672c Ã© é"]
    plain = Tokenizer.from_file(file)
    expected = [[*plain.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    assert encoder.encode(pa.array(texts), 1).to_pylist() == expected
    assert sorted(whole) == sorted([" don't", " <|endoftext|>", " x<|ENDOFTEXT|>", " 12ab", " a\u00a0b", " \u65e5\u672c", " Ã©"])


@needs_tokenizers
def test_language_model_beats_word_counts_on_held_out_texts(spark, data_dir, documents, nothing):
    scores = lm_score.document_scores(spark, f"{data_dir}/sf0.1").filter("held_out")
    total = scores.agg(F.sum("score").alias("own"), F.sum("base_score").alias("base")).first()
    assert total.base < total.own < 0
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    odd = lm_score.score_texts(documents.withColumn("held", F.lit(False)), "held", file).collect()
    assert len(odd) == documents.count() and all(r.score <= 0 and r.n_known == r.n_tokens for r in odd)
    assert lm_score.score_texts(nothing.withColumn("held", F.lit(None).cast("boolean")), "held", file).count() == 0


def test_articles_in_languages_without_stop_words_are_kept():
    # Russian: "A long paragraph of an article about how a large data system works and why that matters."
    body = "Длинный абзац статьи о том, как работает большая система обработки данных и почему это важно."
    for article in ("<article>{}</article>", "<div>{}</div>"):
        inside = article.format(f"<h1>Заголовок</h1><p>{body}</p><p>{body}</p>")
        page = f"<body><ul><li><a href=x>Главная</a></li></ul>{inside}<footer>2024</footer></body>"
        assert html_text.main_text(page) == f"Заголовок\n{body}\n{body}"


def test_link_paragraphs_and_tables_stay_in_an_article():
    body = "This is a long paragraph of the article about how the big system works and why it is of interest."
    cells = [f"Item {i}, model number {i * 1037}, colours red green blue black white, sizes 36 38 40 42 44 46 48" for i in range(3)]
    table = "<table>" + "".join(f"<tr><td>{c}</td></tr>" for c in cells) + "</table>"
    links = "<ul><li><a href=x>More news</a></li></ul>"
    page = f"<body><article><p>{body}</p><p><a href=x>See the full report</a></p>{table}<p>{body}</p>{links}</article></body>"
    assert html_text.main_text(page) == "\n".join([body, "See the full report", *cells, body])


def test_stop_words_are_expected_only_of_languages_with_a_list(spark):
    # Distinct words, so that no other rule is broken; none is a stop word.
    russian = " ".join(f"слово{i}" for i in range(40))
    latin = " ".join(f"word{i}" for i in range(40))
    upper = " ".join(f"THE{'' if i % 4 else ' '}{i}" for i in range(40))
    rows = [(1, russian, None), (2, russian, "ru"), (3, latin, None), (4, latin, "en-GB"), (5, latin, "pl"), (6, upper, "en")]
    documents = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    assert {r.doc_id for r in quality_rules.keep_good(documents, language="lang").collect()} == {1, 2, 5, 6}
    assert {r.doc_id for r in quality_rules.keep_good(documents).collect()} == {1, 2, 6}


@needs_tokenizers
@pytest.mark.parametrize("chunk_ids, ids_at_once", [(1_500_000, 50_000), (300, 100)])
def test_word_counts_and_base_score_equal_a_plain_count(spark, texts, monkeypatch, chunk_ids, ids_at_once):
    monkeypatch.setattr(lm_score, "CHUNK_IDS", chunk_ids)
    monkeypatch.setattr(lm_score, "IDS_AT_ONCE", ids_at_once)
    rows = [(i, t, i % 3 == 0) for i, (_, t, *_) in enumerate(texts) if len(t or "") < 5000]
    rows.append((99, "İstanbul ÉTÉ A b A\tB\x0bC\x1fD", False))
    split = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for i, t, _ in rows}
    counts = Counter(w for i, _, held in rows if not held for w in split[i])
    total = sum(counts.values())
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    found = lm_score.score_texts(spark.createDataFrame(rows, "doc_id int, text string, held boolean"), "held", file).collect()
    assert sorted(r.doc_id for r in found) == sorted(split)
    for r in found:
        words = split[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
        assert r.base_score == pytest.approx(base)


@needs_tokenizers
def test_empty_texts_do_not_shift_words_with_white_space_of_their_own():
    encoder = lm_score.SpacedWordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), 50256)
    texts = ["", "a\u00a0b", "c"]
    alone = [encoder.encode(pa.array([t]), 50256).to_pylist()[0] for t in texts]
    assert alone[0] == [50256]
    assert encoder.encode(pa.array(texts), 50256).to_pylist() == alone


@needs_tokenizers
def test_words_of_held_out_texts_alone_are_not_kept(spark, monkeypatch):
    kept = {}
    monkeypatch.setattr(lm_score, "stored", lambda df, label, *a, f=lm_score.stored: kept.setdefault(label, f(df, label, *a)))
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = [(1, "one two", False), (2, "two three four", True)]
    found = lm_score.score_texts(spark.createDataFrame(rows, "doc_id int, text string, held boolean"), "held", file).collect()
    assert {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens) for r in found} == {1: (3, 3, 3), 2: (4, 2, 3)}
    # Two words and the end of a text.
    assert kept["word-counts"].count() == 3


def _attention_case(count):
    """Made-up tables, and random windows over them: ids 0 to 5 start words, 6 to 8 go on, 9 ends a text."""
    rng, end = np.random.default_rng(3), 9
    tables = attention.make_tables(rng.integers(1, 5000, (3, end + 1)), rng.integers(1, 9, (end + 1, 2)), np.arange(end + 1) < 6, end)
    texts = [np.r_[rng.integers(0, end, 60), end].astype(np.int32) for _ in range(count)]
    seen, following = (np.concatenate([attention.windows(t, end)[i] for t in texts]) for i in (0, 1))
    return tables, texts, seen, following


def test_attention_moves_each_weight_against_its_slope():
    tables, texts, seen, following = _attention_case(12)
    start = attention.start_weights(tables)
    start["q"] *= 0.1

    def loss(w):
        return -np.log(np.concatenate([c for c, *_ in attention.next_chances(w, tables, texts, 9)]).astype(float)).sum()

    # The first step moves every weight by the rate, whatever the size of its slope.
    moved = attention.fit(tables, start, [(seen, following, 1e-3)])
    for name, values in start.items():
        for at in np.ndindex(values.shape):
            up, down = ({n: w.copy() for n, w in start.items()} for _ in range(2))
            up[name][at] += 0.02
            down[name][at] -= 0.02
            slope = loss(up) - loss(down)
            if abs(slope) > 0.01:
                assert np.sign(moved[name][at] - values[at]) == -np.sign(slope), (name, at)


def test_attention_needs_no_more_memory_for_steps_of_more_windows():
    tables, _, seen, following = _attention_case(200)
    peaks = []
    for count in (64, 384):
        tracemalloc.start()
        attention.fit(tables, attention.start_weights(tables), [(seen[:count], following[:count], 1e-3)])
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 1.2 * peaks[0] < 3e6


def test_topics_and_attention_learn_from_every_text(spark):
    # Made-up ids: 0 to 8 start words, 9 ends a text.
    rng, end = np.random.default_rng(1), 9
    texts = [np.r_[rng.integers(0, end, rng.integers(0, 200)), end] for _ in range(60)]
    encoded = spark.createDataFrame([(bytearray(t.astype(np.uint16).tobytes()),) for t in texts], "ids binary").repartition(5)
    outline = np.log(rng.dirichlet(np.ones(3), end + 1)).astype(np.float32)
    counts = lm_score.count_by_topic(encoded, outline)
    expected = np.zeros_like(counts)
    for t in texts:
        expected[:, outline[t].sum(0).argmax()] += np.bincount(t, minlength=end + 1)
    assert (counts == expected).all()
    starts = np.arange(end + 1) < end
    tables = attention.make_tables(counts.T, np.ones((end + 1, 2)), starts, end)
    before = attention.start_weights(tables)
    after, windows = lm_score.fit_attention(encoded, before, tables, end)
    cut = [attention.windows(t.astype(np.int32), end) for t in texts]
    assert windows == sum(len(seen) for seen, _ in cut)

    def loss(w):
        chances = [c for c, *_ in attention.next_chances(w, tables, [t.astype(np.int32) for t in texts], end)]
        return -np.log(np.concatenate(chances)).mean()

    assert loss(after) < loss(before)
