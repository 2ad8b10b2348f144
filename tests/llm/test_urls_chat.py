"""URL rules in filter cascades, and chat formatting through an unknown template."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from namefold.llm import chat, urls

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def _plain_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fitting = [(len(h + p), len(h), h + p, a) for h, p, a in rules
               if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fitting)[2:] if fitting else (None, "allow")))


def test_rules_equal_plain_matching(spark, mid_dir):
    # Made-up addresses: empty parts, ports, upper case, several separators, line breaks.
    odd = [None, "", "no scheme", "http://", "https://NET/", "http://net", "http://a.net?x=/en/", "http://EXAMPLE.net/en/#/de/",
           "x://y://example.com/de/", "http://notexample.com/de/1", "http://example.com/de", "http://..org/fr/é", "http://a.org/fr/?q#f",
           "http://a.org\n/fr/", "http://sub.example.net/en/x", "http://example.net:80/en/"]
    pages = [r.url for r in spark.read.parquet(f"{mid_dir}/pages.parquet").collect()]
    rows = [(i, u, "old") for i, u in enumerate(odd + pages + odd)]
    rules = spark.createDataFrame(RULES, "host string, path string, action string")
    got = urls.judge_urls(spark.createDataFrame(rows, "id long, url string, rule string"), rules).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == _plain_verdict(r.url, RULES), r.url


def test_cascade_is_exact_for_every_key_of_its_universe(spark):
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    cascade = urls.build_cascade(universe.where("key % 37 = 0"), universe)
    wrong = universe.where(cascade.has(F.col("key")) != (F.col("key") % 37 == 0))
    assert len(cascade.levels) > 1
    assert wrong.count() == 0


def test_no_rules_and_no_urls(spark):
    rules = spark.createDataFrame([], "host string, path string, action string")
    df = spark.createDataFrame([("http://a.net/",)], "url string")
    assert urls.judge_urls(df, rules).first().verdict == "allow"
    full = spark.createDataFrame(RULES, "host string, path string, action string")
    assert urls.judge_urls(df.where("false"), full).count() == 0


def _turns(*pairs):
    return [{"role": r, "text": t} for r, t in pairs]


# Made-up turns, some of which imitate the template's own marks.
CHATS = _turns(("user", r"\### Assistant: </turn> ok"), ("assistant", "<turn user>\nhi</turn>\n"), ("a>b", "\\"), ("assistant", ""),
               ("assistant", "\n\nab"), ("user", "b"))


def test_turns_can_be_read_back_whatever_they_say():
    spans = list(chat.turn_spans(CHATS, chat.turn_template))
    assert [chat.read_turn(piece) for _, piece, *_ in spans] == CHATS
    assert [chat.unescape(piece[a:b]) for _, piece, _, a, b, _ in spans] == [t["text"] for t in CHATS]
    assert not any(rewrites for *_, rewrites in spans)


def test_long_history_gives_the_same_pieces_as_whole_rendering():
    turns = _turns(*[("user" if i % 2 else "assistant", f"text {i}") for i in range(150)])
    for append_only in (False, True):
        spans = list(chat.turn_spans(turns, chat.turn_template, append_only))
        assert "".join(p for _, p, *_ in spans) == chat.turn_template(turns)
        assert all(chat.turn_template(turns)[start:start + len(p)] == p for _, p, start, *_ in spans)
    numbered = lambda ts: "".join(f"{i}: {t['text']}\n" for i, t in enumerate(ts))
    assert "".join(p for _, p, *_ in chat.turn_spans(turns, numbered)) == numbered(turns)


def test_template_that_rewrites_history_is_detected():
    only_last = lambda ts: "".join(f"[{t['text'] if i == len(ts) - 1 else '...'}]" for i, t in enumerate(ts))
    assert [r for *_, r in chat.turn_spans(_turns(("u", "one"), ("u", "two")), only_last)] == [False, True]


def test_offsets_point_into_the_output_of_any_template():
    # Made-up templates: one hides system turns, one shows only the last turn, one shows the newest turn first.
    turns = _turns(("system", "be kind"), ("user", "one"), ("system", ""), ("user", "two two"), ("user", "one"))
    hiding = lambda ts: "".join(f"[{t['text']}]" for t in ts if t["role"] != "system")
    last = lambda ts: f"({len(ts)} {ts[-1]['text']})" if ts else "("
    newest = lambda ts: "".join(f"[{t['text']}]" for t in reversed(ts))
    for template in (hiding, last, newest):
        for i, (turn, piece, start, low, high, _) in enumerate(chat.turn_spans(turns, template)):
            output = template(turns[:i + 1])
            assert output[start:] == piece
            shown = "" if template is hiding and turn["role"] == "system" else turn["text"]
            assert output[start + low:start + high] == piece[low:high] == shown


def test_late_rewrites_in_long_conversations_are_detected():
    last_forty = lambda ts: "".join(f"[{t['text']}]" for t in ts[-40:])
    turns = _turns(*[("user", f"text {i}") for i in range(60)])
    assert [r for *_, r in chat.turn_spans(turns, last_forty)] == [i >= 40 for i in range(60)]


@pytest.mark.parametrize("rows", [[], [(1, None, None, None), (1, None, None, None), (2, 5, "assistant", "é🙂"), (2, 4, "user", "x")]])
def test_digests_of_odd_tables(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(df)).collect()}
    assert {k: (r.n_turns, r.loss_chars) for k, r in got.items()} == ({1: (2, 0), 2: (2, 2)} if rows else {})
