"""The comparison of sources against exact arithmetic in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from strata.llm import source_audit

DOCS = "text string, lang string, source string, term string, n int"


def expected(rows, top):
    """Parts, values and ranks for (text, lang, source) rows."""
    counts, docs, out = defaultdict(Counter), defaultdict(Counter), []
    for text, lang, source in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    for lang, seen in docs.items():
        kept = [t for t, n in seen.items() if n >= 3]
        of = {s: c for (other, s), c in counts.items() if other == lang}

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}

        excess = lambda p, q: (p - q) ** 2 // q
        p, q = {s: shares(c) for s, c in of.items()}, shares(sum(of.values(), Counter()))
        for s in of:
            pairs = [(-sum(excess(p[s][t], p[o][t]) for t in kept), o.encode()) for o in of if o != s]
            terms = [(-excess(p[s][t], q[t]), t.encode()) for t in kept if of[s][t] and p[s][t] > q[t]]
            out += [(lang, s, "pair", o.decode(), -v, i) for i, (v, o) in enumerate(sorted(pairs), 1)]
            out += [(lang, s, "term", t.decode(), -v, i) for i, (v, t) in enumerate(sorted(terms)[:top], 1)]
    return sorted(out)


def test_values_are_exact(spark, monkeypatch):
    draw = random.Random(8)
    vocabulary = ["the", "The", "naïve", "z", "Éa", "東京", "it's", "x1y", *(f"w{chr(97 + i)}" for i in range(20))]
    text = lambda: draw.choice([" ", "\n", "7"]).join(draw.choices(vocabulary, k=draw.randint(1, 30)))
    rows = [(text(), draw.choice(["en", "de", None]), draw.choice(["a", "a", "a", "b", "é", None])) for _ in range(60)]
    rows += [(None, "en", "silent"), ("", "fr", "x"), ("seul ici", "fr", "y"), ("the " * 3000, "en", "a")]
    frame = spark.createDataFrame([(*r, "clash", 1) for r in rows], DOCS).repartition(3)
    assert sorted(map(tuple, source_audit.audit_sources(frame, top_terms=5).collect())) == expected(rows, 5)
    for name, small in (("ENTRIES", 20), ("BUCKET_ROWS", 10)):
        monkeypatch.setattr(source_audit, name, small)
    assert sorted(map(tuple, source_audit.audit_sources(frame).collect())) == expected(rows, 200)


def test_no_documents(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], DOCS)).count() == 0
