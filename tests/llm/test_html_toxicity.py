"""Main text of made-up pages, and toxicity scores of plain and disguised texts."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from namefold.llm import html_text, toxicity

# A made-up page with everything around its article that should go.
PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header><a href=/>Home</a></header><nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
<div class="cookie-notice">We use cookies.</div><div class=ad>Buy this now, it is the best thing ever made.</div>
<article><h1>The &amp; title</h1><p>First <b>bold</b>
 line.<br>Same&nbsp;block.<p>Second &lt;block&gt;<aside>See also</aside><form><input name=q>Search</form></article>
<div id="comments"><p>A reader says: this comment is long enough to look like prose, really it is.</p></div>
<aside class=sidebar>More</aside><footer>&copy; us</footer><!-- open"""


def test_article_without_its_surroundings(spark):
    rows = [(1, PAGE), (2, None), (3, ""), (4, "<p>"), (5, "<<<>>> & </div>"), (6, "<p>" * 3000), (7, PAGE)]
    df = spark.createDataFrame([(i, h, "old") for i, h in rows], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in html_text.extract_text(df).collect()}
    want = "The & title\nFirst bold line. Same block.\nSecond <block>"
    assert got[1] == got[7] == want
    assert got[2] == got[3] == got[4] == got[6] == ""


@pytest.mark.parametrize("page", [
    "<html><head><title>Site</title><body><article><p>Kept text.</p></article></body></html>",
    "<body class=wide><div class='no-sidebar'><article><p>Kept text.</p></article></div><div class=sidebar>Gone.</div>",
    "<div class='page has-sidebar header-fixed'><article><p>Kept text.</p></article></div><footer>Gone.</footer>",
    "<article><p class='a hidden b'>Kept text.</p><p hidden>Gone.</p><p hidden=''>Gone.</p></article>",
    "<article class=post><p>Kept text.</p></article><article class='comment'><p>A reader says that this is a long text.</p></article>",
])
def test_common_forms_of_pages(page):
    assert html_text.main_text(page) == "Kept text."


def test_long_article_keeps_every_block():
    blocks = [f"Paragraph {i}" + " word" * (i % 40) for i in range(3000)]
    page = "<nav><a>x</a></nav><article>" + "".join(f"<p>{b}</p>" for b in blocks) + "</article><footer>y</footer>"
    assert html_text.main_text(page) == "\n".join(blocks)


def test_cut_is_the_cheapest_labelling():
    chance = random.Random(3)
    for _ in range(60):
        n = chance.randint(1, 7)
        costs = [(chance.randint(0, 9), chance.randint(0, 9)) for _ in range(n)]
        edges = [(a, b, chance.randint(1, 6)) for a, b in itertools.combinations(range(n), 2) if chance.random() < 0.5]
        price = lambda kept: (sum(drop if k else keep for k, (keep, drop) in zip(kept, costs, strict=True))
                              + sum(c for a, b, c in edges if kept[a] != kept[b]))
        assert price(html_text.cut_labels(costs, edges)) == min(map(price, itertools.product([True, False], repeat=n)))


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up texts; one in four holds an insult and is labelled toxic."""
    chance = random.Random(7)
    words = "the quick brown river runs under bright stars while seven people walk home and talk about bread".split()
    rows = []
    for i in range(800):
        text = chance.choices(words, k=30)
        if i % 4 == 0:
            text.insert(chance.randint(0, 30), chance.choice(["idiot", "moron"]))
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


@pytest.fixture(scope="module")
def model(corpus):
    return toxicity.fit(corpus.where("doc_id % 5 <> 0"), toxicity.learn_characters(corpus))


def test_disguised_words_are_restored_and_scored(spark, model):
    toxic = ["you idiot", "you 1d10t", "what an i d i o t", "what an i.d.i.o.t today", "an i d i o t.",
             "i.d.i.o.t, you", '"i d i o t"', "(m o r o n) he said", "you!i d i o t", "i*d*i*o*t!", "iiiidioooot", "you m0r0n", "IDIOT!"]
    clean = [None, "", "bread and stars", "a 100 b 2000", "the river runs", "!!!", "1 2 3 4 5 6"]
    df = spark.createDataFrame([(t, "x") for t in toxic + clean], "text string, score string")
    scores = [r.score for r in toxicity.score_texts(df, model).collect()]
    assert all(s >= 0.5 for s in scores[:len(toxic)]), scores
    assert all(0 <= s < 0.5 for s in scores[len(toxic):]), scores


def test_characters_of_many_scripts_are_counted_apart(spark):
    # Made-up text with far more different trigrams than one script has.
    chance = random.Random(11)
    texts = ["".join(chr(chance.randint(0x4E00, 0x4E00 + 400)) for _ in range(3000)) for _ in range(50)]
    characters = toxicity.learn_characters(spark.createDataFrame([(t,) for t in texts], "text string"))
    trigrams = Counter(t[i:i + 3] for t in texts for i in range(len(t) - 2))
    pairs = Counter(t[i:i + 2] for t in texts for i in range(len(t) - 1))
    assert len(trigrams) > 100_000
    for trigram in [*itertools.islice(trigrams, 2000), "xyz"]:
        # The last pair of a text is also followed by something: the gap between texts.
        want = np.log((trigrams[trigram] + 0.1) / (pairs[trigram[:2]] + 10))
        assert np.isclose(characters.score(trigram[:2], trigram[2]), want)


def test_long_spaced_out_texts_are_restored(model):
    # A made-up insult, once short and once spaced out over thousands of letters.
    words = "seven people walk home and talk about the idiot under bright stars "
    for times in (1, 3, 100):
        spaced = " ".join((words * times).replace(" ", ""))
        restored = toxicity.restore(spaced, model.characters, {})
        assert restored.replace(" ", "") == spaced.replace(" ", "")
        assert restored.count("idiot") == times


def test_viterbi_finds_the_best_path(model):
    characters = model.characters

    def total(text):
        padded = "  " + text + " "
        return sum(characters.score(padded[i:i + 2], padded[i + 2]) for i in range(len(padded) - 2))

    for stretch in ["1d10t", "m0r0n", "b r e a d", "ssstars"]:
        paths = itertools.product(*toxicity.lattice(stretch))
        best = max(sum(c for _, c in p) + total("".join(r for r, _ in p)) for p in paths)
        got = toxicity.restore_stretch(stretch, characters)
        costs = [sum(c for _, c in p) for p in itertools.product(*toxicity.lattice(stretch)) if "".join(r for r, _ in p) == got]
        assert np.isclose(max(costs) + total(got), best)


def test_held_out_labels_are_predicted(corpus, model):
    judged = toxicity.score_texts(corpus.where("doc_id % 5 = 0"), model)
    assert judged.where((F.col("score") >= 0.5) != (F.col("toxic") == 1)).count() == 0


def test_no_labels_and_no_texts(spark, corpus):
    empty = toxicity.fit(corpus.where("false"), toxicity.learn_characters(corpus.where("false")))
    assert toxicity.score_texts(corpus.limit(3), empty).where("score between 0 and 0.5").count() == 3
    assert toxicity.labelled_sample(corpus.drop("toxic"), corpus.select("doc_id", "toxic"), most=100).count() < 200


def test_texts_that_stay_are_sent_to_python_once(spark, capsys):
    # Column names, types and texts are made up for the test.
    model = toxicity.ToxicityModel(toxicity.CharacterModel(np.zeros(0, np.int64), np.zeros(0, np.int64)),
                                   np.zeros(0, np.uint64), np.zeros(0), -2.0)
    df = spark.createDataFrame([(1, "a text", "x"), (2, None, "y")], "doc_id long, `the text` string, lang string")
    for column, copied, kept in ((F.col("the text"), False, "a text"), (F.col("the text").cast("binary"), True, b"a text")):
        scored = toxicity.score_texts(df.withColumn("the text", column), model, "the text")
        capsys.readouterr()
        scored.explain()
        assert ("text to read" in capsys.readouterr().out) == copied
        assert scored.columns == ["doc_id", "the text", "lang", "score"]
        rows = scored.orderBy("doc_id").collect()
        assert [(r["the text"], r["lang"]) for r in rows] == [(kept, "x"), (None, "y")]
        assert [round(r["score"], 4) for r in rows] == [0.1192, 0.1192]
