"""Chat format, URL filter and source mix."""

import hashlib

import pytest
from pyspark.sql import functions as F

from venuescope.llm import mixing
from venuescope.llm.chat import conversation_digests
from venuescope.llm.urls import filter_urls

TURNS = "conv_id long, turn long, role string, text string"


def test_conversations_read_back_exactly(spark):
    # made-up turns, some with control strings inside
    rows = [
        (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nno"), (1, 0, "user", "Hi <| <||"), (1, 2, "assistant", "<|im_next|>Ünd<"), (1, 3, "assistant", "|im"),
        (2, 0, None, None), (2, 0, None, None), (3, 0, "odd\nrole<|", "\n"), (None, 0, "assistant", ""), (4, 0, "user", "x" * 200_000),
    ]
    found = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, TURNS).repartition(3)).collect()}
    for conv in {r[0] for r in rows}:
        turns = [(r or "", t or "") for c, _, r, t in sorted(rows, key=lambda x: x[1]) if c == conv]
        learned = "".join(t for r, t in turns if r == "assistant")
        assert found[conv].n_turns == len(turns)
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (found[conv].loss_chars, found[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert conversation_digests(spark.createDataFrame([], TURNS)).count() == 0


RULES = [("allow", "org/"), ("block", "bad.org/x/"), ("block", "com/")]


def test_rules_and_models_judge_urls(spark):
    urls = [f"https://garden{k}.org/flowers/{k}" for k in range(60)] + [f"http://casino{k}.com/win/{k}" for k in range(60)]
    odd = [None, "no scheme", "HTTP://Sub.BAD.org/x/1?q", "http://notorg/x", "http://a.org", "http://garden.net/flowers/7", "http://casino.net/win/9"]
    pages = spark.createDataFrame([(k, u, "clash") for k, u in enumerate(urls + odd)], "page_id long, url string, score string")
    found = {r.page_id: r for r in filter_urls(pages, RULES).collect()}
    assert all(found[k].verdict == "allow" and found[k].rule == "org/" for k in range(60))
    assert all(found[k].verdict == "block" for k in range(60, 120))
    assert (found[120].host, found[120].path, found[121].host) == ("", "", "")
    assert (found[122].host, found[122].path, found[122].rule, found[122].verdict) == ("sub.bad.org", "/x/1", "bad.org/x/", "block")
    assert found[123].rule is None and found[124].rule is None
    assert (found[125].verdict, found[126].verdict) == ("allow", "block")
    assert filter_urls(pages.limit(0), RULES).count() == 0


def test_query_strings_count_in_the_models(spark):
    urls = [f"http://a{k}.org/page?flower=tulip{k}" for k in range(60)] + [f"http://a{k}.com/page?bonus=jackpot{k}" for k in range(60)]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://a7.net/page?flower=tulip7", "http://a7.net/page?bonus=jackpot7"])), "page_id long, url string")
    found = {r.page_id: r for r in filter_urls(pages, RULES).collect()}
    assert (found[120].verdict, found[121].verdict) == ("allow", "block")
    assert found[120].path == found[121].path == "/page"


def test_targets_are_shared_again(spark):
    sizes = spark.createDataFrame([("a", 1.0, 10), ("b", 2.0, 1000), ("c", 3.0, 10), (None, 1.0, 0)], "source string, weight double, source_size long")
    target = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert target["a"] == 30 and target["c"] == 30 and target[None] == 0
    assert target["b"] == pytest.approx(960)


def test_mix_meets_its_targets(spark):
    rows = [(k, f"s{k % 5}" if k % 7 else None, k * 13 % 400) for k in range(600)] + [(1, "s1", 13), (None, "s1", 50), (9000, "s2", 30_000), (9001, "s2", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed, _ = mixing.mix_sources(docs, mixing.cyclic_weights(docs))
    found = mixed.collect()
    assert len(found) == len(rows)
    assert all(r.taken <= 3 * r.size for r in found)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert sum(r.taken for r in own) == round(own[0].target)
    again, _ = mixing.mix_sources(docs.repartition(7), mixing.cyclic_weights(docs))
    assert sorted(map(str, again.collect())) == sorted(map(str, found))


def test_mixed_texts_have_the_words_taken(spark):
    rows = [(k, " ".join(f"w{j}" for j in range(k % 90)), f"s{k % 4}") for k in range(300)] + [(1, "w0", "s1"), (5000, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mixed_documents(docs, mixing.cyclic_weights(docs))
    assert mix.columns == ["doc_id", "text", "source", "turn", "position"]
    total = mix.select(F.sum(mixing.word_count())).first()[0]
    assert abs(total - sum(len((t or "").split()) for _, t, _ in rows)) <= 4
