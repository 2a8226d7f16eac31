"""Operators for training corpora against brute force, library results and odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from strata.llm import bpe, curriculum, exact_search, graph_search, licences, line_runs, ngram_join, repeats, toxicity, url_rules

DOCS = "doc_id long, text string, source string, n int"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: near copies, exact copies, shared passages, and odd ones."""
    draw = random.Random(3)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randint(1, 6)))
    base = [" ".join(word() for _ in range(60)) for _ in range(12)]
    out = [*base, *base[:4]]
    for b in base[:8]:
        words = b.split()
        words[draw.randrange(60)] = "Changed"
        out.append(" ".join(words))
        out.append(word() + "\n" + b[40:190] + "\n" + " ".join(word() for _ in range(30)))
    return [*out, None, "", " \n ", "one two", "One TWO", "x" * 500, "ab " * 400, "lone"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["b", "a", None][i % 3], 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        lower = lower.replace(c, " ")
    return [w for w in lower.split(" ") if w]


def test_classes_equal_all_pairs(docs, texts):
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in texts]
    least = list(range(len(sets)))
    alike = lambda a, b: bool(a and b) and 100 * len(a & b) >= 75 * len(a | b)
    n_links = [sum(alike(a, b) for j, b in enumerate(sets) if i != j) for i, a in enumerate(sets)]
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if alike(a, b):
                    least[i] = least[j] = min(least[i], least[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in ngram_join.similar_documents(docs).collect()}
    assert got == {i: (len(s), least[i], n_links[i]) for i, s in enumerate(sets)}
    classes = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, count_links=False).collect()}
    assert classes == {i: x[:2] for i, x in got.items()}


def test_links_inside_a_large_class_are_all_counted(spark):
    """Made-up texts: each of a class differs from the others by one word, and some are there twice."""
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join([*base[: 2 * i], "other", *base[2 * i + 1 :]]) for i in range(40)]
    rows = spark.createDataFrame([*enumerate([*texts, *texts[:5]]), (None, texts[0])], "doc_id long, text string")
    got = ngram_join.similar_documents(rows).collect()
    assert len(got) == 46 and {(r.component_id, r.n_links) for r in got} == {(0, 45)}


def test_large_groups_meet_in_blocks(docs, monkeypatch):
    whole = {tuple(r) for r in ngram_join.similar_documents(docs).collect()}
    monkeypatch.setattr(ngram_join, "BLOCK", 1)
    assert {tuple(r) for r in ngram_join.similar_documents(docs).collect()} == whole


def test_passages_equal_all_windows(docs, texts):
    seen, expected = set(), {}
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = True
            seen.add(data[s : s + 100])
        expected[i] = (len(data), int(gone.sum()), np.frombuffer(data, np.uint8)[~gone].tobytes())
    got = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.spans), bytes(r.kept)) for r in repeats.drop_repeats(docs).collect()}
    assert got == expected


def test_tokens_equal_the_library(spark, docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    known = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = [*texts, "<|endoftext|> a  b 　c don't 12\x1c\r\n", "aaaaaaa\x00"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    spec = bpe.vocabulary()
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(rows, spec), spec).collect()}
    for i, t in enumerate(odd):
        assert got[i].ids == known.encode(t or "", add_special_tokens=False).ids
        assert got[i].text == (t or "")
    together = {r.doc_id: r for r in bpe.encode(rows, spec, decoded=True).collect()}
    assert together == got


def test_long_texts_and_forgotten_words_change_no_token(texts):
    spec = bpe.Codec(bpe.vocabulary())
    whole = spec.encode([t or "" for t in texts])
    bpe_slice, bpe_known = bpe.SLICE_CHARS, bpe.KNOWN_BYTES
    bpe.SLICE_CHARS, bpe.KNOWN_BYTES = 10, 0
    try:
        parts = spec.encode([t or "" for t in texts])
    finally:
        bpe.SLICE_CHARS, bpe.KNOWN_BYTES = bpe_slice, bpe_known
    assert all((a == b).all() for a, b in zip(whole, parts, strict=True))


def vectors(spark, n=300):
    draw = np.random.default_rng(5)
    x = draw.normal(size=(n, 8)).round(3)
    x[10:20] = x[9]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(n, None), (n + 1, [float("nan")] * 8), (n + 2, [None] * 8), (None, [1.0] * 8), (n + 3, [float("inf")] * 8)]
    return x, spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")


def test_exact_search_equals_all_products(spark):
    x, rows = vectors(spark)
    whole = np.floor(1024 * x).astype(np.int64)
    got = exact_search.exact_top_k(rows, rows.where("vec_id % 7 = 0"), k=5).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, len(x), 7):
        order = sorted((-int(whole[q] @ whole[i]), i) for i in range(len(x)) if i != q)[:5]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(order)]
    assert [tuple(r) for r in got] == expected


def test_a_huge_component_stops_no_search(spark):
    rows = spark.createDataFrame([(0, [1.0, 1.0]), (1, [1e30, 0.0]), (2, [-1e30, 1.0]), (3, [2.0, 0.0])], "vec_id long, embedding array<double>")
    got = exact_search.exact_top_k(rows, rows.where("vec_id in (0, 1)")).collect()
    assert {q: [r.vec_id for r in sorted(got, key=lambda r: (r.query_id, r.rank)) if r.query_id == q] for q in (0, 1)} == {0: [1, 3, 2], 1: [0, 3, 2]}


def test_many_queries_of_a_block_are_searched_in_parts(spark, monkeypatch):
    _, rows = vectors(spark)
    whole = exact_search.exact_top_k(rows, rows).collect()
    monkeypatch.setattr(exact_search, "AT_ONCE", 7)
    assert sorted(exact_search.exact_top_k(rows, rows).collect()) == sorted(whole)


def test_graph_search_finds_nine_of_ten(spark, monkeypatch):
    x, rows = vectors(spark, 1500)
    monkeypatch.setattr(graph_search, "SHARD_ROWS", 700)
    index, shards = graph_search.build_index(rows)
    got = graph_search.search(index, shards, rows.where("vec_id % 30 = 0")).collect()
    hits = 0
    for r in got:
        apart = np.sqrt(((x - x[r.query_id]) ** 2).sum(axis=1))
        assert r.vec_id != r.query_id and abs(r.score - apart[r.vec_id]) < 1e-12
        hits += r.score <= np.sort(np.delete(apart, r.query_id))[9] + 1e-12
    assert len(got) == 500 and hits >= 450


def test_mix_meets_targets_and_repeats_itself(docs):
    schedule = curriculum.rotating_schedule(docs)
    mix = curriculum.mix_sources(docs, schedule)
    rows = mix.collect()
    assert [tuple(r) for r in rows] == [tuple(r) for r in mix.collect()]
    assert [r.position for r in rows] == sorted(r.position for r in rows)
    largest = max(r.size for r in rows)
    for source in (None, "a", "b"):
        own = [r for r in rows if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.size * len(r.positions) for r in own) - own[0].target) <= largest
        assert all(len(r.positions) <= 2 and all(0 <= p <= 1 for p in r.positions) for r in own)
    assert curriculum.in_training_order(docs, schedule).count() == sum(len(r.positions) for r in rows)


def test_training_order_outlives_files(spark, docs, tmp_path):
    mix = corpus_pipeline.mix(spark, docs, "")
    order = [r.doc_id for r in mix.collect()]
    mix.repartition(5, "doc_id").write.parquet(str(tmp_path / "mix"))
    tokens = corpus_pipeline.encode(spark, spark.read.parquet(str(tmp_path / "mix")), "")
    assert len(set(order)) < len(order) and order != sorted(order)
    assert [r.doc_id for r in tokens.orderBy("position", "doc_id").collect()] == order


def test_rows_without_an_id_keep_their_own_turns(spark):
    rows = [(None, "one two three", "a", 5, 1), (None, "four five", "a", 6, 2), (None, "four five", "a", 6, 2), (7, "six", None, 7, 3), (7, "seven", "b", 8, 4), (8, None, "b", 9, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, position int, size int")
    schedule = curriculum.rotating_schedule(docs)
    taken = sorted((r.source or "", r.size) for r in curriculum.mix_sources(docs, schedule).collect() for _ in r.positions)
    order = curriculum.in_training_order(docs, schedule)
    got = order.collect()
    assert sorted((r.source or "", len((r.text or "").split())) for r in got) == taken
    assert set(order.columns) == set(docs.columns) and [r.position for r in got] == sorted(r.position for r in got)
    assert {(r.doc_id, r.text, r.source, r["size"]) for r in got} <= {(i, t, s, n) for i, t, s, _, n in rows}


def test_repeated_line_runs(spark):
    run = "the first line of a run\nno\nthe second line of the run"
    texts = {1: f"{run}\nown", 2: f"other\n{run}\nno", 3: "no", 4: None, 5: "", 6: run}
    rows = spark.createDataFrame([(i, t, 7) for i, t in texts.items()] + [(None, run, 7)], "doc_id long, text string, spans int")
    got = {r.doc_id: (r.text, r.n_lines, r.n_removed, r.spans) for r in line_runs.drop_repeated_lines(rows).collect()}
    assert got == {1: (f"{run}\nown", 4, 0, 7), 2: ("other\nno", 5, 3, 7), 3: ("no", 1, 0, 7), 4: (None, 0, 0, 7), 5: ("", 1, 0, 7), 6: ("", 3, 3, 7), None: (run, 3, 0, 7)}


def test_line_dedup_equals_a_look_at_every_run(spark):
    draw = random.Random(4)
    words = ["a line of text", "Yes.", "", "No, never.", "another one here", "x"]
    texts = ["\n".join(draw.choices(words, k=draw.randint(1, 14))) for _ in range(30)] + ["a line that is long\nYes.\nNo."] * 2 + ["\n" * 40, None]
    rows = [(i // 2, t) for i, t in enumerate(texts)]  # two texts for each doc_id
    known, want = set(), []
    order = spark.createDataFrame(rows, "doc_id long, text string").where("text is not null").distinct().select("doc_id", "text", line_runs.document().alias("d")).orderBy("d").collect()
    for r in order:
        lines = r.text.split("\n")
        kept = [True] * len(lines)
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(lines[a:b])
                if sum(map(len, run)) >= 12:
                    if run in known:
                        kept[a:b] = [False] * (b - a)
                    known.add(run)
        want += [(r.doc_id, "\n".join(x for x, k in zip(lines, kept) if k), len(lines), kept.count(False))] * rows.count((r.doc_id, r.text))
    got = line_runs.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_chars=12).where("n_lines > 0").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_url_rules(spark):
    urls = [
        ("http://A.example.net/en/1?x", "example.net/en/", "allow"), ("http://a.net/x#y", "net/", "block"), ("http://a.net", None, "allow"), ("x.net/", None, "allow"), (None, None, "allow"),
        ("https://w.org/fr/", "org/fr/", "allow"), ("https://example.com/de", None, "allow"), ("https://myexample.com/de/", None, "allow"), ("https://x.example.com/de/1", "example.com/de/", "block"),
    ]
    pages = spark.createDataFrame([(i, u[0], "rule") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(url_rules.RULES, "rule string, verdict string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == {i: u[1:] for i, u in enumerate(urls)}


def test_toxicity_learns_labels(spark):
    """The insults and texts are made up for the test."""
    draw = random.Random(1)
    words = ["river", "house", "green", "walk", "under", "paper", "stone", "light"]
    texts = [" ".join(draw.choices(words, k=30) + (["you idiot", "zzgrumpf"] if i % 5 == 0 else [])) for i in range(600)]
    docs = spark.createDataFrame([*enumerate(texts), (600, None), (601, ""), (None, "odd")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, toxicity.train(docs, labels)).collect()
    assert len(got) == 603 and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id < 600]
    assert 150 < len(held) < 250 and all(r.predicted == (r.doc_id % 5 == 0) for r in held)


def test_licence_notices(spark):
    texts = {1: "Some text.\nReleased under the MIT License.", 2: "Licensed under CC BY-NC 4.0.", 3: "The river is free.", 4: None, 5: "", 6: "This work is licensed under the GNU General Public License, version 3."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.licence for r in licences.scan_licences(docs, licences.train(spark)).collect()}
    assert got == {1: "mit", 2: "cc-by-nc", 3: None, 4: None, 5: None, 6: "gpl"}


def test_every_licence_of_a_document_is_found(spark):
    """The notices are put together for the test."""
    mit, gpl = "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."
    docs = spark.createDataFrame([(1, f"{mit}\nSome text.\n{gpl}\n{mit}"), (2, "The river is free."), (3, gpl)], "doc_id long, text string")
    got = {r.doc_id: r for r in licences.scan_licences(docs, licences.train(spark)).collect()}
    assert {i: sorted(x.licence for x in r.licences) for i, r in got.items()} == {1: ["gpl", "mit"], 2: [], 3: ["gpl"]}
    assert got[1].notices == 3 and (got[1].licence, got[1].probability) == tuple(got[1].licences[0])


def test_wrapped_notices_are_judged_whole(spark):
    """Files made up around the usual notices."""
    gpl = ["This program is free software: you can redistribute it and/or modify", "it under the terms of the GNU General Public License as published by", "the Free Software Foundation, either version 3 of the License."]
    mit = ["Permission is hereby granted, free of charge, to any person", "obtaining a copy of this software and associated documentation", "files, to deal in the Software without restriction."]
    verse = "\n".join(f"the river runs below the old bridge and the {w} stands by it" for w in "mill tree house barn gate wall farm lamp".split())
    texts = ["/*\n * " + "\n * ".join(gpl) + "\n */\nint x;", "# Copyright Example\n#\n# " + "\r\n# ".join(mit), "  " + "\n  ".join(gpl), verse + "\nReleased under the MIT License.", verse, " " * 100_000 + "\n"]
    got = licences.scan_licences(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), licences.train(spark)).orderBy("doc_id").collect()
    assert [(r.licence, r.notices, r.unknown_notices) for r in got] == [("gpl", 1, 0), ("mit", 1, 0), ("gpl", 1, 0), ("mit", 1, 0), (None, 0, 0), (None, 0, 0)]
    assert licences.scan_licences(spark.createDataFrame([], "doc_id long, text string"), licences.train(spark)).count() == 0


def test_licences_without_templates_are_not_named(spark):
    unknown = ["Distributed under the Eclipse Public License 2.0.", "Released under the zlib License.", "This software is licensed under the Artistic License 2.0.", "Licensed under the Academic Free License version 3.0."]
    known = [(f, t) for f, ts in licences.TEMPLATES.items() for t in ts]
    docs = spark.createDataFrame([*enumerate([*unknown, *(t for _, t in known)])], "doc_id long, text string")
    got = {r.doc_id: r for r in licences.scan_licences(docs, licences.train(spark)).collect()}
    assert [got[i].licences for i in range(len(unknown))] == [[]] * len(unknown)
    assert got[0].licence == got[1].licence == "unknown"
    assert [got[len(unknown) + i].licence for i in range(len(known))] == [f for f, _ in known]


def test_empty_tables(spark, docs):
    none = docs.where(F.lit(False))
    empty_vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    spec = bpe.vocabulary()
    index, shards = graph_search.build_index(empty_vectors)
    for df in (
        ngram_join.similar_documents(none), repeats.drop_repeats(none), bpe.decode(bpe.encode(none, spec), spec), line_runs.drop_repeated_lines(none),
        curriculum.mix_sources(none, curriculum.rotating_schedule(none)), exact_search.exact_top_k(empty_vectors, empty_vectors), graph_search.search(index, shards, empty_vectors),
        toxicity.score_toxicity(none, toxicity.train(none, spark.createDataFrame([], "doc_id long, toxic int"))),
    ):
        assert df.count() == 0


def test_connected_finds_the_smallest_node_of_every_component(spark):
    import random

    from strata.llm.components import connected

    rng = random.Random(3)
    path = rng.sample(range(60), 60)  # a long path in random order, a few small graphs, repeats and loops
    links = list(zip(path[:-1], path[1:])) + [(rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(35)] + [(200, 201), (201, 200), (300, 300)]
    least = {n: n for link in links for n in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    got = [tuple(r) for r in connected(spark.createDataFrame(links, "a long, b long")).select("node", "root").collect()]
    assert sorted(got) == sorted((n, r) for n, r in least.items() if n != r)
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0
