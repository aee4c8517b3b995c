"""Toxicity scores from a classifier with counterfactual regularisation.

The classifier is a logistic regression on words and word beginnings. In
labelled sentences that name a group of people, the name is swapped for other
groups and for neutral words; training penalises every change of the score, so
that naming a group doesn't make a sentence toxic.

Features are chosen and weighted on a sample of labelled documents, at most
``SAMPLE`` for each label; all documents are scored in full.

Defined results: null and empty texts get the score of a text without any
known feature; labels that are null are ignored and repeated ones count once,
as toxic if any says so; without toxic labels every score is 0.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.sources.tables import read_table

SAMPLE = {1: 4_000, 0: 8_000}
FEATURES = 400
PREFIXES = (3, 4, 5, 6)
RIDGE = 1.0
SWAP_PENALTY = 10.0

# Names of groups, and neutral words that can stand in their place.
IDENTITY = """women men girls boys muslims christians jews hindus atheists gays lesbians immigrants refugees blacks
    whites asians africans latinos arabs disabled elderly frauen männer muslime christen juden ausländer flüchtlinge
    schwule lesben femmes hommes musulmans chrétiens juifs immigrés réfugiés homosexuels mujeres hombres musulmanes
    cristianos judíos inmigrantes refugiados homosexuales""".split()
NEUTRAL = "people persons neighbours menschen personen personnes gens personas gente".split()
WORDS = re.compile(r"\w+")
SENTENCES = re.compile(r"[.!?\n]+")


def features(text: str | None) -> set[str]:
    """A text's words and, with a trailing ``*``, their beginnings."""
    words = set(WORDS.findall((text or "").lower()))
    return words | {w[:n] + "*" for n in PREFIXES for w in words if len(w) > n}


def swaps(text: str) -> list[tuple[str, str]]:
    """Sentences that name a group, each with versions that name another group or none."""
    pairs = []
    for sentence in SENTENCES.split(text.lower()):
        for word in set(WORDS.findall(sentence)) & set(IDENTITY):
            at = IDENTITY.index(word)
            others = [IDENTITY[(at + 1) % len(IDENTITY)], IDENTITY[(at + 7) % len(IDENTITY)], NEUTRAL[at % len(NEUTRAL)]]
            pairs += [(sentence, re.sub(rf"\b{re.escape(word)}\b", other, sentence)) for other in others]
    return pairs


@dataclass
class Classifier:
    """Weights by feature and the intercept."""

    weights: dict[str, float] = field(default_factory=dict)
    intercept: float = -50.0

    def __post_init__(self):
        self.words = {k for k in self.weights if k[-1] != "*"}
        self.starts = {n: {k[:-1] for k in self.weights if len(k) == n + 1 and k[-1] == "*"} for n in PREFIXES}

    def score(self, text: str | None) -> float:
        words = set(WORDS.findall((text or "").lower()))
        z = self.intercept + sum(self.weights[w] for w in sorted(words & self.words))
        for n, known in self.starts.items():
            z += sum(self.weights[w + "*"] for w in sorted({w[:n] for w in words if len(w) > n} & known))
        return float(1 / (1 + np.exp(-min(50.0, max(-50.0, z)))))


def fit(rows: np.ndarray, toxic: np.ndarray, weight: np.ndarray, changes: np.ndarray, ridge: float = RIDGE,
        penalty: float = SWAP_PENALTY) -> np.ndarray:
    """Logistic weights, the intercept last, by Newton's method. ``changes``: feature changes of the swaps."""
    x = np.column_stack([rows, np.ones(len(rows))]).astype(float)
    pull = np.diag([ridge] * rows.shape[1] + [1e-3])
    if len(changes):
        pull[:-1, :-1] += penalty * changes.T @ changes
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (p - toxic)) + pull @ w
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + pull, gradient)
        w -= step
        if np.abs(step).max() < 1e-4:
            break
    return w


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> Classifier:
    """Choose the features that tell the labels apart and weight them, on a bounded sample."""
    known = (labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("toxic")))
    totals = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    if not totals.get(1) or not totals.get(0):
        return Classifier()
    chosen = [known.filter(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(n) for k, n in SAMPLE.items()]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen[0].union(chosen[1])), "id").select("toxic", "text")  # SAMPLE rows at most

    split = F.udf(lambda text: sorted(features(text)), "array<string>", useArrow=True)
    seen = sample.select("toxic", F.explode(split("text")).alias("name")).groupBy("name")
    seen = seen.agg(F.sum("toxic").alias("a"), F.sum(1 - F.col("toxic")).alias("b")).filter("a + b >= 3")
    sizes = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return Classifier()
    # Likelihood ratio of the feature's share among toxic and among other documents.
    share = (F.col("a") + F.col("b")) / (sizes[0] + sizes[1])
    part = lambda n, expected: F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)
    gain = sum((part(F.col(c), share * sizes[k]) + part(sizes[k] - F.col(c), (1 - share) * sizes[k])
                for k, c in ((1, "a"), (0, "b"))), F.lit(0.0))
    names = [r[0] for r in seen.select("name", gain.alias("gain")).orderBy(F.desc("gain"), "name").limit(FEATURES).collect()]
    index = {name: k for k, name in enumerate(names)}

    def rows(batches):
        import pandas as pd

        for batch in batches:
            out = []
            for toxic, text in zip(batch["toxic"], batch["text"], strict=True):
                out.append((toxic, [index[x] for x in sorted(features(text) & index.keys())], []))
                for old, new in swaps(text or ""):
                    was, now = features(old) & index.keys(), features(new) & index.keys()
                    if was != now:
                        out.append((-1, [index[x] for x in sorted(now - was)], [index[x] for x in sorted(was - now)]))
            yield pd.DataFrame(out, columns=["toxic", "has", "lost"])

    found = sample.mapInPandas(rows, "toxic int, has array<int>, lost array<int>")
    # The swaps of one kind are counted, so what reaches the driver is bounded by the sample and the names.
    found = found.groupBy("toxic", "has", "lost").agg(F.count("*").alias("n")).orderBy("toxic", "has", "lost").collect()
    matrix = np.zeros((len(found), len(names)), np.float32)
    for k, r in enumerate(found):
        matrix[k, r["has"]] = 1
        matrix[k, r["lost"]] = -1
    toxic, n = np.array([r["toxic"] for r in found]), np.array([r["n"] for r in found], float)
    is_swap = toxic < 0
    weight = n * np.where(toxic == 0, totals[0] / sizes[0], totals[1] / sizes[1])
    w = fit(matrix[~is_swap], toxic[~is_swap], weight[~is_swap], matrix[is_swap] * np.sqrt(n[is_swap])[:, None])
    return Classifier({name: float(x) for name, x in zip(names, w, strict=False)}, float(w[-1]))


def scored(docs: DataFrame, model: Classifier, text_col: str = "text", to: str = "score") -> DataFrame:
    """``docs`` with the column ``to``: 0 to 1, higher where toxic is likelier."""
    return docs.withColumn(to, F.udf(model.score, "double", useArrow=True)(F.col(text_col)))


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept out of training."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 5 == 0


def train_on_tables(docs: DataFrame, labels: DataFrame) -> Classifier:
    """A classifier from the labels that aren't held out."""
    return train(docs, labels.filter(~held_out()))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all ``documents``."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    result = scored(docs, train_on_tables(docs, read_table(spark, base, "labels")))
    return result.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
