"""Secrets in texts: fixed rules, and a character network for what they miss.

Rules find assigned values (``password = ...``), access keys and long
hexadecimal runs; their findings always count. Every other candidate, a long
run of key-like characters with letters and digits, is judged with its
surroundings by a small convolutional network. The rules' findings are its
examples of secrets; in half of them other text of the document stands before
the value, so the network also learns what a value itself looks like. Ordinary
text and candidates made of words and numbers are its harmless examples. All other
candidates may be secrets, so nothing is learned from them. The outputs are
calibrated on findings kept apart; the threshold is ``SURE``, or lower where that is
needed to find ``RECALL`` of those.

The network learns from the examples of all documents, dealt out in groups of about
``GROUP``. In each round every group improves a copy of the network, and the copies'
weighted mean starts the next round. Each example of the rarer kind is in several groups
if otherwise some would have few of them.

Defined results: null and empty texts have no findings; without findings to
learn from, only the rules apply; repeated rows are scanned once each.
Positions count characters, the end exclusive.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdant.sources.tables import read_table

GROUP = 20_000
ROUNDS = 12
LEAST = 20  # examples of each kind, without which nothing is learned
RECALL = 0.98
SURE = 0.9
KINDS = ("assign", "access", "hex", "learned")

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")  # the run starts at its first character, so this equals a filter by length
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
# Words and numbers between separators, as in names of pages and files.
HARMLESS = re.compile(r"[+/_=-]*(?:(?:[A-Za-z][a-z]*|[0-9]{1,8})(?:[+/_=-]+|\Z))+")

BEFORE, WIDTH = 24, 64  # characters of context before a candidate, and in all
CODES, FILTERS, SPAN = 128, 24, 5


def rule_findings(text: str) -> list[tuple[str, int, int]]:
    """What the fixed rules find: (kind, start, end), by start and then kind."""
    found = [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20] if "AKIA" in text else []
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def candidates(text: str, found: list[tuple[str, int, int]]) -> list[tuple[int, int]]:
    """Key-like runs with letters and digits that no finding overlaps."""
    spans, k, reach = [], 0, 0
    for m in CANDIDATE.finditer(text):
        run = m[0]
        while k < len(found) and found[k][1] < m.end():  # both lists are in order, so one pass is enough
            k, reach = k + 1, max(reach, found[k][2])
        if not run.isalpha() and re.search("[0-9]", run) and re.search("[A-Za-z]", run):
            if reach <= m.start():
                spans.append(m.span())
    return spans


def window(text: str, start: int, after: int | None = None, context: int = BEFORE) -> np.ndarray:
    """Character codes around a candidate, which always begins at ``BEFORE``; as if it stood at ``after`` if given.

    ``context`` limits the characters before it, as at the start of a text.
    """
    at = start if after is None else after
    before = text[max(0, at - context):at]
    line = before.rjust(BEFORE) + text[start:start + WIDTH - BEFORE]
    return np.minimum(np.frombuffer(line.ljust(WIDTH).encode("utf-32-le"), "<u4"), CODES - 1).astype(np.uint8)


class Network:
    """One convolution over characters, the maximum and mean over the candidate and the maximum before it."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.conv = rng.normal(0, 0.3, (SPAN, CODES, FILTERS)).astype(np.float32)
        self.out = rng.normal(0, 0.1, 3 * FILTERS).astype(np.float32)
        self.bias, self.scale, self.shift, self.threshold = 0.0, 1.0, 0.0, 2.0
        self.steps = [np.full_like(self.conv, 1e-3), np.full_like(self.out, 1e-3)]  # squares of all steps so far

    def state(self) -> np.ndarray:
        """All that ``fit`` changes, as one row of numbers."""
        return np.concatenate([x.ravel() for x in (self.conv, self.out, *self.steps, np.float32([self.bias]))])

    def load(self, state: np.ndarray) -> None:
        for own in (self.conv, self.out, *self.steps):
            own[...] = state[:own.size].reshape(own.shape)
            state = state[own.size:]
        self.bias = float(state[0])

    def _forward(self, x: np.ndarray):
        size = WIDTH - SPAN + 1
        act = np.maximum(sum(self.conv[k][x[:, k:k + size]] for k in range(SPAN)), 0)
        before, value = act[:, :BEFORE - SPAN + 1], act[:, BEFORE:]
        return act, np.concatenate([value.max(1), value.mean(1), before.max(1)], axis=1)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self._forward(x)[1] @ self.out + self.bias if len(x) else np.zeros(0)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(x) + self.shift, -30, 30)))

    def fit(self, x: np.ndarray, y: np.ndarray, turn: int = 0, rate: float = 0.05) -> None:
        """One pass of gradient descent with Adagrad steps on the logistic loss; ``turn`` decides the order."""
        order, batch = np.random.default_rng(turn).permutation(len(x)), 128
        balance = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum())) * len(y)
        if len(x):
            for rows in np.split(order, range(batch, len(order), batch)):
                act, pooled = self._forward(x[rows])
                p = 1 / (1 + np.exp(-np.clip(pooled @ self.out + self.bias, -30, 30)))
                error = ((p - y[rows]) * balance[rows] / len(rows)).astype(np.float32)
                back = error[:, None] * self.out
                grad = np.zeros_like(act)
                n, f = np.ogrid[:len(rows), :FILTERS]
                grad[n, BEFORE + act[:, BEFORE:].argmax(1), f] += back[:, :FILTERS]
                grad[:, BEFORE:] += back[:, None, FILTERS:2 * FILTERS] / (act.shape[1] - BEFORE)
                grad[n, act[:, :BEFORE - SPAN + 1].argmax(1), f] += back[:, 2 * FILTERS:]
                grad *= act > 0
                steps = [np.zeros_like(self.conv), pooled.T @ error + 1e-4 * self.out]
                grad = grad.reshape(-1, FILTERS)
                for k in range(SPAN):  # the sum for each character, over places sorted by character
                    codes = x[rows, k:k + act.shape[1]].ravel()
                    places = np.argsort(codes, kind="stable")
                    begin = np.flatnonzero(np.diff(codes[places], prepend=np.uint8(CODES)))
                    steps[0][k][codes[places[begin]]] = np.add.reduceat(grad[places], begin)
                for weights, step, total in zip((self.conv, self.out), steps, self.steps, strict=True):
                    total += step ** 2
                    weights -= rate * step / np.sqrt(total)
                self.bias -= rate * float(error.sum())

    def calibrate(self, z: np.ndarray, y: np.ndarray, n: np.ndarray, recall: float = RECALL) -> None:
        """Fit the outputs to the observed shares (Platt), then set a threshold that keeps ``recall``.

        ``n`` examples of kind ``y`` have the output ``z``. Both kinds count the same.
        """
        weight = np.where(y == 1, n / n[y == 1].sum(), n / n[y == 0].sum()) * 500
        design, w = np.column_stack([z, np.ones(len(z))]), np.array([1.0, 0.0])
        for _ in range(20):
            p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
            w -= np.linalg.solve((design * (weight * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2),
                                 design.T @ (weight * (p - y)) + 0.01 * w)
        if w[0] > 0:
            self.scale, self.shift = map(float, w)
        order = np.flatnonzero(y == 1)[np.argsort(-z[y == 1])]
        last = z[order[np.searchsorted(np.cumsum(n[order]), recall * n[order].sum())]]
        self.threshold = min(SURE, float(1 / (1 + np.exp(-np.clip(self.scale * last + self.shift, -30, 30)))))


def train(docs: DataFrame, text_col: str = "text") -> Network | None:
    """A network taught by the rules' findings in all of ``docs``; None without enough of them."""

    def examples(batches):
        import pyarrow as pa

        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                found = rule_findings(text or "")
                for kind, start, end in found:
                    if kind == "assign":  # the value, not the name before it
                        start = end - len(re.search(r"[A-Za-z0-9+/_.=-]*\Z", text[start:end])[0])
                    rows.append((1, window(text, start, text.rfind(" ", 0, len(text) // 2) + 1 if start % 2 else None,
                                           start * 7 % (BEFORE + 1) if start % 4 > 1 else BEFORE).tobytes()))
                unsure = [(start, end) for _, start, end in found]
                for a, b in candidates(text or "", found):
                    if HARMLESS.fullmatch(text, a, b):
                        rows.append((0, window(text, a, context=a * 7 % (BEFORE + 1) if a % 4 > 1 else BEFORE).tobytes()))
                    else:
                        unsure.append((a, b))
                # Ordinary words are no secrets either: one for each text, away from what may be a secret.
                at = len(text or "") // 2
                if text and not any(a < at + WIDTH - BEFORE and at - BEFORE < b for a, b in unsure):
                    rows.append((0, window(text, at).tobytes()))
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary())],
                                  names=["secret", "window"])

    texts = docs.select(F.col(text_col).alias("text"))
    seen = texts.mapInArrow(examples, "secret int, window binary").distinct()
    # A quarter is kept apart for calibration.
    seen = seen.withColumn("apart", F.pmod(F.shiftright(F.xxhash64("window"), 32), F.lit(4)) == 0).checkpoint()
    sizes = {0: 0, 1: 0} | {r["secret"]: r["count"] for r in seen.groupBy("secret").count().collect()}
    rare, common = sorted(sizes, key=sizes.get)
    if sizes[rare] < LEAST:
        return None
    return _calibrated(seen, _taught(seen, rare, -(-sizes[common] // GROUP), sizes[common] // (4 * sizes[rare])))


def _taught(seen: DataFrame, rare: int, groups: int, copies: int) -> Network:
    """A network after ``ROUNDS`` passes over the examples in ``groups``; those of kind ``rare`` are in up to ``copies`` groups."""
    more = F.when(F.col("secret") == rare, max(1, min(groups, copies)) - 1).otherwise(0)
    dealt = seen.filter(~F.col("apart")).select("secret", "window", F.explode(F.sequence(F.lit(0), more)).alias("copy"))
    group = F.pmod(F.pmod(F.xxhash64("window"), F.lit(groups)) + F.col("copy"), F.lit(groups))
    dealt = dealt.select("secret", "window", group.alias("group")).repartition(groups, "group").checkpoint()
    network = Network()
    for turn in range(ROUNDS):

        def improve(batches, network=network, turn=turn):
            import pyarrow as pa

            if held := [batch for batch in batches if batch.num_rows]:
                rows = pa.Table.from_batches(held).sort_by("window")
                network.fit(_windows(rows["window"]), rows["secret"].to_numpy(), turn)
                yield pa.record_batch([pa.array([len(rows)], pa.int64()), pa.array([network.state().tobytes()], pa.binary())],
                                      names=["n", "state"])

        learned = dealt.mapInArrow(improve, "n long, state binary").collect()  # one row for each group
        network.load(np.average([np.frombuffer(r["state"], np.float32) for r in learned], axis=0, weights=[r["n"] for r in learned]))
    return network


def _windows(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, WIDTH)


def _calibrated(seen: DataFrame, network: Network) -> Network:
    """``network`` with its outputs calibrated on the examples kept apart, or on all if a kind is missing there."""

    def outputs(batches):
        import pyarrow as pa

        for batch in batches:
            windows = _windows(batch.column("window"))
            z = [network.logits(windows[at:at + 1024]) for at in range(0, len(windows), 1024)]
            z = np.floor(100 * np.concatenate([np.zeros(0), *z])).astype(np.int64)
            yield pa.record_batch([batch.column("secret"), batch.column("apart"), pa.array(z)], names=["secret", "apart", "z"])

    # Hundredths are fine enough, and there are few different ones.
    counts = seen.mapInArrow(outputs, "secret int, apart boolean, z long").groupBy("secret", "apart", "z").count().collect()
    apart = [r for r in counts if r["apart"]]
    y, z, n = np.array([(r["secret"], r["z"] / 100, r["count"]) for r in (apart if len({r["secret"] for r in apart}) == 2 else counts)]).T
    network.calibrate(z, y, n)
    return network


def find_secrets(docs: DataFrame, network: Network | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id and ``spans``, an array of (kind, start, end) by start and kind."""

    def scan(batches):
        import pyarrow as pa

        for batch in batches:
            ids = batch.column("id")
            found, looked = [], []
            for k, value in enumerate(batch.column("text")):
                text = value.as_py() or ""
                found.append(rule_findings(text))
                if network is not None:
                    looked += [(k, a, b, window(text, a)) for a, b in candidates(text, found[-1])]
            for at in range(0, len(looked), 1024):
                part = looked[at:at + 1024]
                for (k, a, b, _), p in zip(part, network.probability(np.array([x[3] for x in part])), strict=True):
                    if p >= network.threshold:
                        found[k].append(("learned", a, b))
            spans = [[{"kind": x, "start": a, "end": b} for x, a, b in sorted(f, key=lambda x: (x[1], KINDS.index(x[0])))]
                     for f in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([ids, pa.array(spans, kind)], names=["id", "spans"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(scan, "id long, spans array<struct<kind: string, start: long, end: long>>")
    return found.withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in all ``documents``: counts by rule and the spans as text."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = find_secrets(docs, train(docs))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    rules = F.filter("spans", lambda s: s["kind"] != "learned")
    return found.select("doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
                        F.sha2(line(rules), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"))
