"""Toxicity scores from gradient-boosted trees over a few dense text features, calibrated by isotonic regression."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import read_table

#: Common insults in English, German, French and Spanish.
INSULTS = """
    idiot idiots moron morons stupid dumb loser losers clown clowns scum trash garbage pathetic worthless disgusting
    imbecile cretin jerk fool ugly filthy vermin parasite bastard bitch asshole fuck fucking shit crap retard
    dumm dumme idioten trottel abschaum versager wertlos widerlich arschloch dreck
    imbécile débile crétin minable ordure salaud connard merde pathétique dégoûtant
    estúpido imbécil idiota basura escoria inútil asqueroso mierda perdedor patético
""".split()
SECOND_PERSON = "you your yours yourself you're du dich dir dein deine tu toi ton ta vous votre tú te usted eres".split()
#: Digits and signs written in place of letters.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
DISGUISE = re.compile(r"(?<=[a-z])[013457@$!]+(?=[a-z])")
DISGUISED = re.compile(r"\w*[a-z][013457@$!]+[a-z]\w*")
LABELLED_ROWS = 20_000  # most labelled rows that the trees are fitted on
LEARNED_STEMS = 200  # most word beginnings that the labels add to the lexicon
STEM_LENGTHS = (5, 7)
FEATURES = (
    "insults", "insults_per_word", "distinct", "stems", "stems_per_word", "distinct_stems", "near_you", "you",
    "capitals", "shouted", "exclamations", "punctuation", "disguised", "words",
)
WORD = re.compile(r"\w+")


def stems(word: str) -> list[str]:
    return [word[:n] for n in STEM_LENGTHS if len(word) >= n]


@dataclass(frozen=True)
class Lexicon:
    """Known insults, words of address, and word beginnings learned from labels."""

    insults: frozenset[str] = frozenset(INSULTS)
    second_person: frozenset[str] = frozenset(SECOND_PERSON)
    learned: frozenset[str] = frozenset()

    def features(self, texts: list[str | None]) -> np.ndarray:
        """One row of FEATURES per text, each from the whole text."""
        you, shouted = re.compile(r"\b(?:" + "|".join(sorted(self.second_person)) + r")\b"), re.compile(r"\b[A-Z]{3,}\b")
        short, long = STEM_LENGTHS
        rows = []
        for text in texts:
            text = text or ""
            lower = text.lower()
            counts = Counter(WORD.findall(lower))
            words = max(1, counts.total())
            found = self.insults & counts.keys()
            hits = sum(counts[w] for w in found)
            learned = [n for w, n in counts.items() if w[:short] in self.learned or w[:long] in self.learned]
            places = [m.start() for w in found for m in re.finditer(rf"\b{re.escape(w)}\b", lower)]
            near = sum(you.search(lower, max(0, at - 30), at + 40) is not None for at in places)
            # The pattern for whole words is slow, so it only sees the lines where a sign stands between letters.
            lines = [s for s in lower.splitlines() if DISGUISE.search(s)]
            disguised = sum(w.translate(LOOKALIKES) in self.insults for s in lines for w in DISGUISED.findall(s))
            signs = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=128)
            size = max(1, len(text))
            rows.append((
                hits, 100 * hits / words, len(found), sum(learned), 100 * sum(learned) / words, len(learned),
                near, 100 * sum(counts[w] for w in self.second_person & counts.keys()) / words, signs[65:91].sum() / size,
                100 * len(shouted.findall(text)) / words, 100 * signs[33] / words, signs[33:48].sum() / size, disguised, np.log1p(words),
            ))
        return np.array(rows, np.float64).reshape(-1, len(FEATURES))


@dataclass
class Trees:
    """Boosted trees for two classes: every tree is a list of levels, each splitting all its nodes."""

    base: float
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    steps: tuple[np.ndarray, np.ndarray] = (np.array([-50.0, 50.0]), np.array([0.0, 1.0]))

    @staticmethod
    def fit(x: np.ndarray, y: np.ndarray, rounds: int = 60, depth: int = 3, rate: float = 0.15, cuts: int = 32, least: float = 0.5) -> Trees:
        """Newton boosting of the log-loss over at most ``cuts`` quantile cuts a feature."""
        p = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        model = Trees(float(np.log(p / (1 - p))), [])
        edges = [np.unique(np.quantile(c, np.linspace(0, 1, cuts + 1)[1:-1])) for c in x.T]
        bins = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T, strict=True)], 1)
        raw = np.full(len(y), model.base)
        for _ in range(rounds):
            p = 1 / (1 + np.exp(-raw))
            grad, hess = y - p, p * (1 - p)
            feature, cut = np.zeros(2**depth - 1, int), np.full(2**depth - 1, np.inf)
            node = np.zeros(len(y), int)
            for at in range(2**depth - 1):
                here = np.flatnonzero(node == at)
                g, h, best = grad[here].sum(), hess[here].sum(), 1e-6
                for f, e in enumerate(edges):
                    if not len(e) or not len(here):
                        continue
                    gl = np.bincount(bins[here, f], grad[here], len(e) + 1).cumsum()[:-1]
                    hl = np.bincount(bins[here, f], hess[here], len(e) + 1).cumsum()[:-1]
                    gain = np.where((hl > least) & (h - hl > least), gl**2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g**2 / (h + 1), 0)
                    if gain.max() > best:
                        best, feature[at], cut[at] = gain.max(), f, e[gain.argmax()]
                node[here] = 2 * at + 1 + (x[here, feature[at]] > cut[at])
            leaf = node - (2**depth - 1)
            value = rate * np.bincount(leaf, grad, 2**depth) / (np.bincount(leaf, hess, 2**depth) + 1)
            model.trees.append((feature, cut, value))
            raw += value[leaf]
        return model

    def raw(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.base)
        for feature, cut, value in self.trees:
            node = np.zeros(len(x), int)
            for _ in range(int(np.log2(len(value)))):
                node = 2 * node + 1 + (x[np.arange(len(x)), feature[node]] > cut[node])
            out += value[node - len(feature)]
        return out

    def calibrate(self, raw: np.ndarray, y: np.ndarray) -> Trees:
        """Isotonic regression of the labels on raw scores, by pooling neighbours that fall."""
        levels, first = np.unique(raw, return_inverse=True)
        pools: list[list[float]] = []  # weight, sum of labels, highest raw score
        for at, n, s in zip(levels, np.bincount(first), np.bincount(first, y), strict=True):
            pools.append([n, s, at])
            while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
                n, s, at = pools.pop()
                pools[-1] = [pools[-1][0] + n, pools[-1][1] + s, at]
        self.steps = (np.array([p[2] for p in pools]), np.array([(p[1] + 0.5 * y.mean()) / (p[0] + 0.5) for p in pools]))
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(x), *self.steps), 0, 1)


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, whose labels are for testing only."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def count_stems(labelled: DataFrame) -> DataFrame:
    """stem, half, toxic, clean: in how many documents of either half and label a word beginning occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            seen: Counter[tuple[str, int, int]] = Counter()
            for text, half, toxic in zip(b["text"].to_pylist(), b["half"].to_pylist(), b["toxic"].to_pylist(), strict=True):
                seen.update((s, half, toxic) for s in {s for w in set(WORD.findall((text or "").lower())) for s in stems(w)})
            rows = list(seen)
            yield pa.record_batch({
                "stem": pa.array([r[0] for r in rows], pa.string()), "half": pa.array([r[1] for r in rows], pa.int32()),
                "toxic": pa.array([seen[r] * r[2] for r in rows], pa.int64()), "clean": pa.array([seen[r] * (1 - r[2]) for r in rows], pa.int64()),
            })

    counts = labelled.select("text", "half", "toxic").mapInArrow(count, "stem string, half int, toxic long, clean long")
    return counts.groupBy("stem", "half").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_stems(counts: DataFrame, toxic: int, clean: int) -> frozenset[str]:
    """The word beginnings at least four times as frequent in toxic documents, at most LEARNED_STEMS."""
    lift = ((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1))
    summed = counts.groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    rows = summed.where((F.col("toxic") >= 3) & (lift >= 4)).orderBy(F.desc(F.col("toxic") * F.log(lift)), "stem").limit(LEARNED_STEMS)
    return frozenset(r["stem"] for r in rows.collect())


@dataclass(frozen=True)
class Model:
    lexicon: Lexicon
    trees: Trees

    def score(self, texts: list[str | None]) -> np.ndarray:
        return self.trees.score(self.lexicon.features(texts))


def train(docs: DataFrame, labels: DataFrame, most: int = LABELLED_ROWS) -> Model:
    """Fit lexicon, trees and calibration on labelled documents that aren't held out, at most ``most`` of them by a hash of the id.

    Without both labels every score is 0, or 1 if all labels are toxic.
    """
    use = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    use = use.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).cast("int")
    labelled = docs.select("doc_id", "text").join(F.broadcast(use), "doc_id").withColumn("half", half)  # at most ``most`` ids
    labelled = labelled.checkpoint()
    sizes = {(r["half"], r["toxic"]): r["count"] for r in labelled.groupBy("half", "toxic").count().collect()}
    rows_of = lambda toxic, *halves: sum(sizes.get((h, toxic), 0) for h in halves)
    toxic, clean = rows_of(1, 0, 1), rows_of(0, 0, 1)
    if not toxic or not clean:
        flat = float(toxic > 0)
        return Model(Lexicon(), Trees(0.0, [], (np.array([-1.0, 1.0]), np.array([flat, flat]))))

    counts = count_stems(labelled).checkpoint()
    # Each half is measured with stems that the other half has taught, as new documents are.
    taught = [Lexicon(learned=learn_stems(counts.where(F.col("half") != h), rows_of(1, 1 - h), rows_of(0, 1 - h))) for h in (0, 1)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = [taught[h].features([t])[0] for t, h in zip(b["text"].to_pylist(), b["half"].to_pylist(), strict=True)]
            yield pa.record_batch({"doc_id": b["doc_id"], "toxic": b["toxic"], "x": pa.array(x, pa.list_(pa.float64()))})

    rows = labelled.mapInArrow(measure, "doc_id long, toxic int, x array<double>").toPandas().sort_values("doc_id", kind="stable")
    x, y = np.stack(rows["x"].to_list()), rows["toxic"].to_numpy(np.float64)
    raw, fold = np.zeros(len(y)), np.arange(len(y)) % 4
    for k in range(4):  # every row is scored by trees that haven't seen it
        raw[fold == k] = Trees.fit(x[fold != k], y[fold != k]).raw(x[fold == k])
    return Model(Lexicon(learned=learn_stems(counts, toxic, clean)), Trees.fit(x, y).calibrate(raw, y))


def score_toxicity(docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from ``threshold`` on) for every row.

    Null text counts as empty; a null doc_id stays null. Repeated rows are scored each.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.record_batch({"doc_id": b["doc_id"], "score": model.score(b["text"].to_pylist())})

    return (
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")
        .select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
    )


def drop_toxic(docs: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """The rows whose text scores below ``threshold``, with all their columns."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield b.filter(pa.array(model.score(b["text"].to_pylist()) < threshold))

    return docs.mapInArrow(kept, docs.schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every stored document by a model of the stored labels."""
    docs = read_table(spark, tables_dir, "documents")
    return score_toxicity(docs, train(docs, read_table(spark, tables_dir, "labels")))
