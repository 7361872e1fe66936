"""Operators on pages, conversations and embeddings."""

from __future__ import annotations

import json

import numpy as np

from contrail.llm import chat, embedding_dedup, url_reputation


def test_url_verdicts(spark):
    """Made-up URLs: rules by longest match, and one host with many bad pages."""
    urls = {
        0: "http://A.example.org/es/1?x", 1: "https://example.org/en/12", 2: "https://notexample.org/en/1", 3: "http://x.com/de/#a", 4: "http://x.com/fr/",
        5: None, 6: "no scheme", 7: "http://x.com?/de/", **{i: f"http://bad.example.net/{i}" for i in range(10, 60)}, **{i: f"http://h{i}.fine.net/" for i in range(60, 160)},
    }
    pages = spark.createDataFrame([(i, u, "k") for i, u in urls.items()], "page_id long, url string, host string")
    labels = spark.createDataFrame([(i, 0 if i < 60 else 1, None) for i in range(10, 160)], "doc_id long, quality int, toxic int")
    got = {r["page_id"]: r for r in url_reputation.judged_urls(pages, labels).collect()}
    assert [(got[i]["host"], got[i]["path"], got[i]["rule"]) for i in range(8)] == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"), ("notexample.org", "/en/1", "org/"),
        ("x.com", "/de/", "com/de/"), ("x.com", "/fr/", "com/fr/"), ("", "", None), ("", "", None), ("x.com", "", None),
    ]
    assert [got[i]["verdict"] for i in range(5)] == ["block", "block", "allow", "block", "allow"]
    assert {got[i]["verdict"] for i in range(10, 60)} == {"block"} and {got[i]["verdict"] for i in range(60, 160)} == {"allow"}
    assert url_reputation.judged_urls(pages.limit(0), labels.limit(0)).count() == 0


def test_chat_round_trip(spark):
    """Made-up turns that hold the format's own marks."""
    texts = ["<|end|>\n<|turn user|>", "\\<\\\\|x", "", "ok\n", "<\\|"]
    turns = [("user" if i % 2 else "assistant", t) for i, t in enumerate(texts)] + [("tool|> é", "x")]
    text, learn = chat.formatted(turns)
    assert chat.read_back(text) == turns
    assert [chat.unescaped(text[a:b]) for a, b in learn] == texts[::2]
    records = [
        json.dumps({"messages": [{"role": "user", "content": "a"}, {"role": "assistant", "content": "b"}]}),
        json.dumps({"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": "b"}]}),
        json.dumps({"instruction": "a", "output": "b"}), json.dumps({"response": "b", "prompt": "a"}), "{", None, json.dumps({"other": 1}), json.dumps({"messages": []}),
    ]
    rows = spark.createDataFrame(list(enumerate(records)), "conv_id long, record string")
    got = {r["row"][0]: r["formatted"] for r in chat.chats(rows).collect()}
    assert len({got[i] for i in range(4)}) == 1 and chat.read_back(got[0]) == [("user", "a"), ("assistant", "b")]
    assert [got[i] for i in range(4, 8)] == [None, None, None, ""]


def test_embedding_duplicates(spark):
    random = np.random.default_rng(3)
    base = random.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:30] + 0.05 * random.normal(size=(30, 16)), base[:5]]).round(4).tolist()
    vectors += [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0], []]
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    unit = np.array(vectors[:95]) / np.linalg.norm(vectors[:95], axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(rows).collect()}
    assert [got[i]["n_links"] for i in range(95)] == links.tolist()
    assert [(got[i]["n_links"], got[i]["component_id"]) for i in range(95, 101)] == [(0, i) for i in range(95, 101)]
    assert embedding_dedup.near_duplicates(rows.limit(0)).count() == 0


def test_all_links_of_a_large_group_are_counted(spark):
    """One group around a common vector, in which about half of all pairs link, among vectors that stand apart."""
    random = np.random.default_rng(5)
    group = random.normal(size=32) + 0.21 * random.normal(size=(3_000, 32))
    vectors = np.concatenate([group, random.normal(size=(1_500, 32))]).astype(np.float32)
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<float>")
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert 1_000 < np.median(links[:3_000]) < 2_500
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(rows).collect()}
    assert [got[i]["n_links"] for i in range(len(vectors))] == links.tolist()
    assert {got[i]["component_id"] for i in range(3_000) if links[i]} == {0}


def test_odd_vectors(spark):
    """Other lengths, values whose squares overflow, repeated and missing ids, and clashing column names."""
    vectors = [(1, [1e200, 1e200]), (2, [1e200, 1e200]), (3, [1.0, 1.01]), (4, [1e-200, -1e-200]), (5, [1.0, 2.0, 3.0]), (6, [1.0, 2.0, 3.1]), (6, [1.0, -1.0]), (None, [1.0, 1.0])]
    rows = spark.createDataFrame([(i, v, 0, "x") for i, v in vectors], "vec_id long, embedding array<double>, n int, V string")
    got = sorted(map(tuple, embedding_dedup.near_duplicates(rows).collect()), key=str)
    assert [r[:2] for r in got[:3]] == [(1, 2), (2, 2), (3, 2)] and {r[2] for r in got[:3]} == {1}
    assert got[3:] == sorted([(4, 1, 4, True), (5, 1, 5, True), (6, 2, 4, False), (6, 2, 4, False), (None, 0, None, True)], key=str)
