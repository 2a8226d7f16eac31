"""Benchmark texts found in documents, against a look at every run of words."""

from __future__ import annotations

import random
import re

from strata.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, items string, runs int", "item_id long, text string"


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def expected(text, benchmark, window):
    found, hit, w = set(), set(), words(text)
    for item, other in benchmark:
        o = words(other)
        for run in {tuple(o[i : i + window]) for i in range(max(1, len(o) - window + 1))} - {()}:
            for i in range(len(w) - len(run) + 1):
                if tuple(w[i : i + len(run)]) == run:
                    found.add(item)
                    hit.update(range(i, i + len(run)))
    return len(w), len(hit), sorted(str(i) for i in found if i is not None)


def test_hits_equal_all_runs_of_words(spark, monkeypatch):
    draw = random.Random(2)
    text = lambda n: " ".join(draw.choice(["Ab", "cd", "é", "7", "x"]) for _ in range(n))
    benchmark = [(i, text(draw.randint(4, 9))) for i in range(12)] + [(12, "Lone"), (13, None), (14, "... !"), (None, "nobody's"), (15, "lone"), (12, "other words")]
    texts = [text(draw.randint(0, 60)).replace(" ", draw.choice([" ", "\n- ", "、 ("])) for _ in range(40)]
    texts += [None, "", "?!", "LONE.", "nobody's", "An other — words, 🙂 other words", benchmark[0][1] * 30]
    docs = spark.createDataFrame([(None if i == 3 else i // 2, t, "x", 1) for i, t in enumerate(texts)], DOCS).repartition(2)
    items = spark.createDataFrame(benchmark, ITEMS)
    want = sorted((repr(None if i == 3 else i // 2), *expected(t, benchmark, 5)) for i, t in enumerate(texts))
    for most in (decontamination.MAX_WINDOWS, 15):  # one automaton, then several
        monkeypatch.setattr(decontamination, "MAX_WINDOWS", most)
        got = decontamination.find_benchmarks(docs, items, window=5).collect()
        assert sorted((repr(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in got) == want


def test_spans_are_places_in_the_original_text(spark):
    text = "Überall 🙂: WHAT is -- the\ncapital of Peru? Lima. Not what is the."
    docs = spark.createDataFrame([(1, text, None, None)], DOCS)
    found = decontamination.find_benchmarks(docs, spark.createDataFrame([(1, "What is the capital of Peru?")], ITEMS), window=4).first()
    assert [text[s.start : s.end] for s in found.spans] == ["WHAT is -- the\ncapital of Peru"]


def test_long_items_are_cut_into_all_their_runs(monkeypatch):
    monkeypatch.setattr("strata.llm.words.PIECE", 1)
    runs = [r for part in decontamination.word_runs(" ".join(f"w{chr(97 + i)}" for i in range(20)), 7) for r in part]
    assert len(runs) == len(set(runs)) == 14 and all(len(r.split()) == 7 for r in runs)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "some words", None, None)], DOCS), spark.createDataFrame([(1, "some words")], ITEMS)
    assert decontamination.find_benchmarks(docs.limit(0), items).count() == 0
    assert tuple(decontamination.find_benchmarks(docs, items.limit(0)).first()) == (1, 2, 0, [], [])
