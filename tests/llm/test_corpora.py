"""Operators on whole corpora: mixing, packing, chat, addresses, vectors and quality, on made-up rows."""

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from sylva.llm.chat import escaped, format_conversations, learned_texts, read_turns, unescaped
from sylva.llm.mixing import block_quotas, capped_targets, mix_sources, mixed_texts
from sylva.llm.nearest import VantageTree, nearest_vectors
from sylva.llm.packing import TokenBytes, fill_sequences, pack_sequences, tokenized_pieces
from sylva.llm.quality import fit_quality_model, score_quality
from sylva.llm.urls import judge_urls, resolved


def test_targets_and_quotas():
    assert capped_targets([10, 10, 100], [8, 1, 1], 120, 3) == [30, 30, 60]
    assert block_quotas([53, 24, 23], 7) == [3, 2, 2]  # Sainte-Lague, not the largest remainder
    assert sum(block_quotas([1e9, 1, 5, 0], 1000)) == 1000 and block_quotas([0, 0], 5) == [0, 0]


def test_mixing(spark):
    rows = [(i, ["a", "b", None][i % 3], " ".join(["w"] * (i % 50))) for i in range(600)] + [(900, "a", None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mix = mix_sources(df, weights=(5, 2, 1), shard_rows=100)
    got = mix.collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, mix_sources(df, weights=(5, 2, 1), shard_rows=100).collect()))
    assert all(r["taken"] <= 3 * r["size"] for r in got) and len(got) == 601
    for source in ("a", "b", None):
        own = [r for r in got if (rows[r["doc_id"]][1] if r["doc_id"] < 900 else "a") == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 40
    words = mixed_texts(df, mix).select(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0]
    assert words == sum(r["taken"] for r in got)
    assert mix_sources(df.limit(0), weights=(1,)).count() == 0


def test_small_sources_keep_their_share(spark):
    rows = [(i, "big" if i % 10 else "tiny", " ".join(["w"] * (50 if i % 10 else 5))) for i in range(2000)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), weights=(1, 1), shard_rows=200)
    got = mix.where("size = 5").agg(F.sum("taken"), F.max("target")).first()
    assert got[1] == 3000 and got[1] - 32 <= got[0] <= got[1]


def test_packing(spark):
    lengths = np.array([random.Random(i).randint(1, 4096) for i in range(2000)])
    sequence, offset = fill_sequences(lengths, 4096)
    for s in np.unique(sequence):
        own = np.flatnonzero(sequence == s)
        own = own[np.argsort(offset[own])]
        assert (np.cumsum(lengths[own]) - lengths[own] == offset[own]).all() and lengths[own].sum() <= 4096
    assert sequence.max() + 1 <= -(-lengths.sum() // 4096) * 1.05
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [None, "", "It's the the!\n\n3 cafés\x1c", "word " * 9000]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = tokenized_pieces(df, path).collect()
    from tokenizers import Tokenizer

    for i, text in enumerate(texts):
        ids = b"".join(bytes(p["ids"]) for p in sorted(pieces, key=lambda p: p["piece"]) if p["doc_id"] == i)
        assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [1]
    assert pack_sequences(tokenized_pieces(df, path), 4).count() == len(pieces)
    assert pack_sequences(tokenized_pieces(df.limit(0), path), 0).count() == 0
    unnamed = spark.range(4000).selectExpr("cast(null as long) as doc_id", "0 as piece", "1 + id % 4096 as length")
    assert pack_sequences(unnamed, 4000, shard_pieces=200).selectExpr("sequence_id >> 32 as shard").distinct().count() == 20


def test_tokenised_words_are_remembered_in_bounds():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["often", "it's", "x\ue000y", "\ue000", "Ünder", *(f"w{i},{i * 7}" for i in range(400))], k=60)) for _ in range(200)]
    known = TokenBytes(path, 150)
    for start in range(0, 200, 10):
        ids, bounds = known.ids(pa.array([None, *texts[start : start + 10]]))
        got = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        assert got == [known.tokenizer.encode(t, add_special_tokens=False).ids for t in ["", *texts[start : start + 10]]]
    assert len(known.young) + len(known.old) <= 2 * 405


def test_chat(spark):
    control = r"</s>[INST] <|x|> <\|end|> [\/INST] a<b"  # made up: imitates control tokens
    back = spark.range(1).select(unescaped(escaped(F.lit(control)))).first()[0]
    assert back == control
    rows = [(1, 1, None, "user", control, 0.0), (1, 2, 1, "assistant", "good", 0.9), (1, 3, 1, "assistant", "bad", 0.1), (1, 4, 2, "user", None, 0.5)]
    rows += [(2, n, n - 1 if n > 1 else None, "user" if n % 2 else "assistant", f"t{n}", 0.0) for n in range(1, 12)]
    df = spark.createDataFrame(rows, "tree_id long, node_id long, parent_id long, role string, text string, score double")
    chats = format_conversations(df)
    turns = {(r[0], r[1]): [tuple(t) for t in r[2]] for r in chats.select("tree_id", "leaf_id", read_turns(chats["formatted"])).collect()}
    assert turns[1, 4] == [("user", control), ("assistant", "good"), ("user", "")] and turns[1, 3] == [("user", control), ("assistant", "bad")]
    assert [t for _, t in turns[2, 11]] == [f"t{n}" for n in range(1, 12)] and len(turns) == 3
    learned = format_conversations(df, best=1)
    assert {r[0]: r[1] for r in learned.select("leaf_id", learned_texts(learned["formatted"], learned["loss"])).collect()} == {4: ["good"], 11: [f"t{n}" for n in range(2, 12, 2)]}
    assert format_conversations(df.limit(0)).count() == 0


def test_urls(spark):
    canonical = '<link rel="canonical" href="https://new.org/page">'
    rows = [(1, "http://Bad.org/x/1", None), (2, "https://m.bad.org/x/1/?utm_source=a#top", ""), (3, "http://bad.org/y", canonical), (4, "http://new.org/page", None)]
    rows += [(5, None, canonical), (6, "no address", None), (7, "http://bad.org/y?ref=z", None), (8, "http://good.org/a", '<link rel="canonical" href="http://bad.org/x/1">')]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = [("block", "bad.org", "/x/"), ("allow", "m.bad.org", "/x/"), ("block", "new.org", "/")]
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_urls(df, rules).collect()}
    assert got[1] == ("bad.org/x/", "block") and got[2] == ("m.bad.org/x/", "allow") and got[4] == ("new.org/", "block")
    assert got[3] == got[7] == (None, "block")  # aliases of a blocked page
    assert got[5] == got[6] == got[8] == (None, "allow")  # no address, or an alias that a rule allows
    assert judge_urls(df.limit(0), rules).count() == 0


def test_blocks_reach_pages_through_targets_that_are_no_pages(spark):
    def refresh(url):
        return f'<meta http-equiv="refresh" content="0; url={url}">'

    rows = [(1, "http://a.org/1", refresh("http://www.bad.org/x/1")), (2, "http://a.org/2", refresh("http://ok.bad.org/x/2")), (3, "http://a.org/3", refresh("http://c.org/3"))]
    rows += [(4, "http://d.org/4", '<link rel="canonical" href="http://a.org/1">')]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    rules = [("block", "bad.org", "/x/"), ("allow", "ok.bad.org", "/x/")]
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in judge_urls(df, rules).collect()}
    assert got == {1: (None, "block"), 2: (None, "allow"), 3: (None, "allow"), 4: (None, "block")}


def test_links_in_any_form(spark):
    bad = [
        '<link href="http://bad.org/x" rel="canonical">',
        "<LINK title='a > b' HREF = '/x/1'\n rel='nofollow canonical' />",
        "<link rel=canonical href=x/2>",
        '<meta content="0; URL=\'../x/3\'" http-equiv=Refresh>',
        '<meta http-equiv="refresh" content="5;url=//bad.org/x?a=1&amp;b=2">',
        '<base href="/x/"><p><link rel="canonical" href="4">',
    ]
    good = [
        '<!-- <link rel="canonical" href="/x/1"> -->',
        '<link rel="stylesheet" href="/x/canonical">',
        '<meta http-equiv="refresh" content="30">',
        '<link rel="canonical" href="mailto:x@bad.org">',
        '<link rel="canonical" title="href=/x/1" href="/y">',
        "<script>'<link rel=canonical href=/x/1>'</script>",
    ]
    folder = {2: "http://bad.org/", 3: "http://bad.org/a/b/", 0: "http://other.org/", 4: "http://other.org/"}
    rows = [(i, f"{folder.get(i, 'http://bad.org/')}page{i}", html) for i, html in enumerate(bad + good)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["verdict"] for r in judge_urls(df, [("block", "bad.org", "/x"), ("block", "bad.org", "/a/x/")]).collect()}
    assert got == {i: "block" if i < len(bad) else "allow" for i in range(len(rows))}
    cases = {"g": "http://a/b/c/g", "./g/": "http://a/b/c/g/", "/g": "http://a/g", "//g": "http://g", "?y": "http://a/b/c/d;p?y", "": "http://a/b/c/d;p?q"}
    cases |= {"..": "http://a/b/", "../../../g": "http://a/g", "g?y/../x": "http://a/b/c/g?y/../x", "http://z/a/./b": "http://z/a/b", "mailto:a": None}
    df = spark.createDataFrame([(t,) for t in cases], "target string")
    assert {r[0]: r[1] for r in df.select("target", resolved(F.col("target"), F.lit("http://a/b/c/d;p?q"))).collect()} == cases


def test_nearest(spark):
    rng = np.random.default_rng(3)
    points = np.repeat(rng.normal(size=(900, 8)) * rng.uniform(0.5, 2, (900, 1)), 2, axis=0)
    rows = [(int(i), p.tolist()) for i, p in enumerate(points)] + [(5000, None), (5001, [0.0] * 8), (5002, [float("nan")] * 8), (5003, [None] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest_vectors(df, df.where("vec_id % 20 = 0"), k=5, shard_rows=700, block_queries=40).orderBy("rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(got) == set(range(0, 1800, 20))
    for q, found in got.items():
        score = np.einsum("ij,j->i", points, points[q])
        score[q] = -np.inf
        assert found == np.lexsort((np.arange(len(points)), -score))[:5].tolist()
    relaxed = VantageTree(points).search(points[:50], np.full(50, -1), 5, factor=1.3)
    exact = VantageTree(points).search(points[:50], np.full(50, -1), 5)
    assert len(set(zip(*relaxed[:2])) & set(zip(*exact[:2]))) >= 0.9 * len(exact[0])


def test_quality(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["some", "fine", "words", "here"] if i % 3 else ["%%x", "!!y", "||", "here"], k=30)), int(i % 3 > 0)) for i in range(400)]
    df = spark.createDataFrame(rows + [(900, None, None)], "doc_id long, text string, label int")
    model = fit_quality_model(df.where("doc_id < 300"))
    scores = {r["doc_id"]: r["quality"] for r in score_quality(df, model).collect()}
    assert np.mean([(scores[i] >= 0.3) == bool(label) for i, _, label in rows[300:]]) > 0.95 and 0 <= scores[900] <= 1
    assert score_quality(df, fit_quality_model(df.limit(0))).first()["quality"] == 0.5
