"""Tokenizing, benchmark search and language identification on small, odd and real texts."""

from __future__ import annotations

import re

import numpy as np
import pytest
import regex
import tiktoken

from namefold.llm import byte_bpe, decontaminate, langid

# Made up for these tests: odd white space, long runs, control strings and broken-looking text.
ODD_TEXTS = [None, "", " ", "a", "it's  we'll\n\n  x ", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "Größe 123 ñandú 日本語のテキスト 🙂🙂",
             "<|endoftext|> \t\r\n", "xyz" * 30000, "ab" * 5000 + " end", "   tail", "àé"]


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.load_ranks(byte_bpe.multilingual_rank_file())


def test_token_ids_equal_the_public_library(spark, ranks, mid_dir):
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [(i, t, "kept") for i, t in enumerate(ODD_TEXTS)]
    rows += [(100 + r.doc_id, r.text, "kept") for r in spark.read.parquet(f"{mid_dir}/documents.parquet").limit(300).collect()]
    df = spark.createDataFrame(rows, "doc_id long, text string, `ids` string")
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(df, ranks), ranks).collect()
    assert len(got) == len(rows)
    texts = {r[0]: r[1] or "" for r in rows}
    for row in got:
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded) == texts[row.doc_id].encode()


def test_rank_queue_pops_lowest_rank_then_leftmost():
    queue = byte_bpe.RankQueue(50_000)
    entries = [(49_999, 1), (7, 9), (7, 2), (4096, 5), (64, 3), (7, 4)]
    for rank, position in entries:
        queue.push(rank, position)
    assert [queue.pop() for _ in entries] == sorted(entries)
    assert not queue.top and not queue.buckets


def test_fast_split_equals_the_full_pattern():
    fast, full = byte_bpe.splitter(), regex.compile(byte_bpe.PATTERN).findall
    random = np.random.default_rng(5)
    alphabet = list("ab'sretvlmd  \n\t\x1c\x85\xa0\u3000éß1²½٣Ⅷ_-!́日")
    for text in ["".join(random.choice(alphabet, 60)) for _ in range(500)] + [t for t in ODD_TEXTS if t]:
        assert fast(text) == full(text)


def _plain_hits(text, items):
    """Word-by-word comparison of every window with every place."""
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = cut(text), set(), set()
    for item, body in items:
        own = cut(body)
        for i in range(len(own) - 9 if len(own) > 10 else min(len(own), 1)):
            window = own[i:i + 10]
            for j in range(len(words) - len(window) + 1):
                if words[j:j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


def test_benchmark_search_equals_plain_comparison(spark):
    passage = "one two three four five six seven eight nine ten eleven Twelve"
    items = [(1, passage), (2, "short answer"), (3, None), (4, "..."), (5, "two three four five six seven eight nine ten eleven"), (10, "short answer")]
    texts = [None, "", "?!", "nothing here", f"Before, {passage.upper()}... after", "a Short-Answer! shorter answer", "é short\nanswer " * 3,
             "one two three four five six seven eight nine ten", f"{passage} {passage}", "short", "ab short answerx"]
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_hit int")
    windows = decontaminate.benchmark_windows(spark.createDataFrame(items, "item_id long, text string"))
    for row in decontaminate.find_benchmark(df, windows).collect():
        text = texts[row.doc_id]
        assert (row.n_words, row.n_hit, row["items"]) == _plain_hits(text, items), text
        inside = " ".join(text[s.start:s.end] for s in row.spans) if text else ""
        assert _plain_hits(inside, [])[0] == row.n_hit


def test_empty_benchmark_finds_nothing(spark):
    windows = decontaminate.benchmark_windows(spark.createDataFrame([], "item_id long, text string"))
    df = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert decontaminate.find_benchmark(df, windows).first().n_hit == 0


def test_language_model_is_right_on_held_out_texts(spark, mid_dir):
    rows = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = langid.fit(rows.where("doc_id % 4 <> 2"))
    judged = langid.predict(rows.where("doc_id % 4 = 2"), model).toPandas()
    assert (judged["lang_pred"] == judged["lang"]).mean() > 0.95
    assert judged["score"].between(0, 1).all()


def test_language_of_odd_texts_and_of_an_unlabelled_corpus(spark):
    labelled = spark.createDataFrame([("the cat", "en"), ("der Hund", "de"), (None, "fr"), ("x", None)], "text string, lang string")
    df = spark.createDataFrame([(None,), ("",), ("123 !",), ("the",), ("日本",)], "text string")
    model = langid.fit(labelled)
    assert model.languages == ["de", "en"]
    assert [r.lang_pred for r in langid.predict(df, model).collect()][:4] == ["und", "und", "und", "en"]
    nothing = langid.fit(labelled.where("false"))
    assert {r.lang_pred for r in langid.predict(df, nothing).collect()} == {"und"}
