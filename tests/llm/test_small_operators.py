import os

import pytest
from pyspark.sql import functions as F

from shoplens.llm import chat, jobs, url_filter


def plain_verdict(url, rules):
    """The longest fitting rule by trying all of them."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    end = min((rest.index(c) for c in "/?#" if c in rest), default=len(rest))
    host, path = rest[:end].lower(), rest[end:].split("?")[0].split("#")[0]
    fits = [(len(h + p), v == "block", h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_url_verdicts_match_brute_force(spark, sf_dir):
    made_up = [None, "", "no scheme", "HTTP://EXAMPLE.org", "http://example.org/en/1", "http://example.org/en/", "http://notexample.org/es/",
               "http://a.b.com/de/x?y#z", "http://com/fr/", "http://example.org?x/es/", "http://.org/", "http://org./", "ftp://x.example.org/es/#"]
    pages = spark.read.parquet(os.path.join(sf_dir, "pages.parquet")).select("url").union(spark.createDataFrame([(u,) for u in made_up], "url string"))
    rules = [*jobs.URL_RULES, ("block", "b.com", ""), ("allow", "a.b.com", "/d"), ("allow", "example.org", "/en/12")]
    found = url_filter.judge_urls(pages.withColumn("host", F.lit(1)), rules).collect()
    assert len(found) == pages.count()
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(r.url, rules)
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0
    assert url_filter.RuleTrie(rules).find("example.org", "/" + "x" * 5_000_000) == ("org/", "allow")
    with pytest.raises(ValueError):
        url_filter.judge_urls(pages, rules, max_rules=3)


#: A chat made up for the test, with a repeated number, a nameless speaker and a mark inside a text.
CHAT = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", "Hello"), (1, 3, "ann", None), (1, 3, " ", "psst"), (2, 0, "system", "x")]


def test_each_participant_becomes_the_assistant(spark):
    turns = spark.createDataFrame(CHAT, "conv_id long, turn long, role string, text string")
    found = {r.assistant: r for r in chat.rotate_perspectives(turns).collect()}
    assert set(found) == {"ann", "bob"}
    assert found["bob"].dialogue == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user name=ann\nHi < |im_end|><|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user\npsst<|im_end|>\n<|im_start|>user name=ann\n<|im_end|>\n"
    )
    masked = {name: [r.dialogue[m.start : m.end] for m in r["mask"]] for name, r in found.items()}
    assert masked == {"ann": ["Hi < |im_end|><|im_end|>", "<|im_end|>"], "bob": ["Hello<|im_end|>"]}
    assert chat.rotate_perspectives(turns.limit(0)).count() == 0


def test_long_conversations_come_in_parts(spark):
    turns = spark.range(1000).select(F.lit(None).cast("long").alias("conv_id"), F.col("id").alias("turn"),
                                     F.when(F.col("id") == 999, "late").otherwise("early").alias("role"), F.col("id").cast("string").alias("text"))
    found = chat.rotate_perspectives(turns, turns_per_part=100)
    assert found.count() == 20 and found.agg(F.sum("n_turns")).first()[0] == 2000
    assert found.where("assistant = 'late' and size(mask) > 0").count() == 1


def plain_views(turns, per_part, before):
    """Dialogue and learned texts of every view, turn by turn, for turns with a speaker and unique numbers."""
    found = {}
    for conv in {t[0] for t in turns}:
        said = sorted(t[1:] for t in turns if t[0] == conv)
        opening = next((t for t in said if t[1] == "system"), None)
        for name in {t[1] for t in said} - {"system"}:
            for part in {t[0] // per_part for t in said}:
                start = part * per_part
                shown = [t for t in said if start - before <= t[0] < start + per_part]
                shown = [opening, *shown] if opening and opening[0] < start - before else shown
                heads = {name: "assistant", "system": "system"}
                dialogue = "".join(f"<|im_start|>{heads.get(who, f'user name={who}')}\n{text}<|im_end|>\n" for _, who, text in shown)
                found[conv, name, part] = (dialogue, [f"{text}<|im_end|>" for n, who, text in shown if who == name and n >= start])
    return found


@pytest.mark.parametrize("per_part,before", [(256, 8), (10, 3), (10, 0), (5, 5)])
def test_parts_of_long_conversations_open_with_what_came_before(spark, per_part, before):
    """Made-up conversations: a short one, long ones with the scene set early, late and never, and one with missing numbers."""
    names = ["ann", "bob", "cid"]
    chats = [(1, range(4), 0), (2, range(600), 0), (3, range(35), 18), (4, range(25), None), (5, [0, 1, 2, 30, 31, 47], 1)]
    turns = [(conv, n, "system" if n == scene else names[n % 3], f"text {n}") for conv, numbers, scene in chats for n in numbers]
    rows = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), turns_per_part=per_part, turns_before=before)
    found = {(r.conv_id, r.assistant, r.part): (r.dialogue, [r.dialogue[m.start : m.end] for m in r["mask"]]) for r in rows.collect()}
    assert found == plain_views(turns, per_part, before)


def test_every_turn_is_learned_once(spark, odd_dir):
    turns = spark.read.parquet(os.path.join(odd_dir, "conversations.parquet"))
    found = chat.rotate_perspectives(turns)
    spoken = turns.where("trim(role) not in ('', 'system')").count()
    assert found.select(F.sum(F.size("mask"))).first()[0] == spoken
