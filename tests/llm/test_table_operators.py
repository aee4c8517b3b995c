"""Manifest, filter audit and quality rules against brute-force versions, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from verdant.llm import filter_audit, merkle_manifest, quality_rules

LONG = " ".join(random.Random(3).choices("the of lorem ipsum dolor sit amet, Rest und von".split(), k=20_000))
# Invented texts: nulls, blanks, symbols, copies, repeated lines and passages.
TEXTS = [None, "", "  \n\t ", "one two", "The same text.", "The same text.", "the same text.", LONG, LONG + " x", "A B C D E F G",
         "a|b #x $y", "line one here\nline one here\n\n\nline two\nline one here", "x " * 30, "ünï – çödé 字 😀",
         "the cat sat on the mat and the cat sat on the mat again with no other words than these here",
         "a\x0bb\x0cc\rd e f", " ".join(f"word{k}" for k in range(120))]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark):
    """Every text under several ids, sources and languages, with columns named like the operators' own."""
    rng = random.Random(5)
    rows = [(k, TEXTS[k % len(TEXTS)], rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "ä", None, f"s{k}"]), k * 3)
            for k in range(400)]
    rng.shuffle(rows)
    return spark.createDataFrame([(*r, 1, "x", 0.5) for r in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, at int, row string, words double")


# --- manifest ---------------------------------------------------------------------------------


def levels(digests: list[str]) -> list[list[str]]:
    found = [digests]
    while len(found[-1]) > 1:
        found.append([sha("".join(found[-1][k:k + 16])) for k in range(0, len(found[-1]), 16)])
    return found


def expected_proofs(rows, changed) -> dict:
    """Proofs folded leaf by leaf from levels held in memory."""
    by_source = defaultdict(list)
    for doc_id, source, digest in sorted(rows, key=lambda r: r[0]):
        by_source[source].append((doc_id, digest))
    trees = {s: levels([d for _, d in leaves]) for s, leaves in by_source.items()}
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    top = levels([trees[s][-1][0] for s in order])
    result = {}
    for place, source in enumerate(order):
        for at, (doc_id, digest) in enumerate(by_source[source]):
            siblings, folded = "", changed.get(doc_id, digest)
            for tree, k in ((trees[source], at), (top, place)):
                for level in tree[:-1]:
                    run, own = level[k // 16 * 16:k // 16 * 16 + 16], k % 16
                    siblings += "".join(run[:own] + run[own + 1:])
                    folded, k = sha("".join(run[:own] + [folded] + run[own + 1:])), k // 16
            result[doc_id] = (digest, trees[source][-1][0], top[-1][0], siblings, folded)
    return result


@pytest.mark.parametrize("size", [0, 1, 2, 17, 400])
def test_every_leaf_climbs_to_the_root(spark, docs, tmp_path, monkeypatch, size):
    monkeypatch.setattr(merkle_manifest, "SLICE", 16)  # nodes above 16 leaves are joined in slices
    rows = [(r.doc_id, r.source, sha(repr(r))) for r in docs.orderBy("doc_id").limit(size).collect()]
    changed = {doc_id: sha("changed") for doc_id, _, _ in rows if doc_id % 7 == 3}
    leaves = spark.createDataFrame([(*r, changed.get(r[0], r[2])) for r in rows], "id long, source string, digest string, claimed string")
    nodes = merkle_manifest.build(leaves, str(tmp_path / "manifest"))
    got = {r.id: (r.leaf, r.subroot, r.root, r.siblings, r.folded_root) for r in merkle_manifest.proofs(nodes, "claimed").collect()}
    assert got == expected_proofs(rows, changed)
    assert all((leaf[4] == leaf[2]) == (doc_id not in changed) for doc_id, leaf in got.items())


def test_repeated_rows_and_null_ids_have_a_proof_each(spark, tmp_path):
    rows = [(1, "a", sha("1")), (1, "a", sha("1")), (1, "a", sha("2")), (None, "a", sha("3")), (None, None, sha("3"))]
    nodes = merkle_manifest.build(spark.createDataFrame(rows, "id long, source string, digest string"), str(tmp_path / "manifest"))
    got = merkle_manifest.proofs(nodes).collect()
    assert Counter((r.id, r.leaf) for r in got) == Counter((i, d) for i, _, d in rows)
    assert all(r.folded_root == r.root for r in got)


def test_digest_tells_null_empty_and_moved_characters_apart(spark):
    rows = spark.createDataFrame([(None, "ab"), ("", "ab"), ("a", "b"), ("ab", ""), ("ab", None)], "x string, y string")
    got = [r[0] for r in rows.select(merkle_manifest.row_digest(F.col("x"), F.col("y"))).collect()]
    assert got == [sha("-2:ab"), sha("0:2:ab"), sha("1:a1:b"), sha("2:ab0:"), sha("2:ab-")]


# --- filter audit -----------------------------------------------------------------------------


def test_audit_equals_running_every_order(spark, docs):
    labels = {k: (k % 3 == 0, k % 5 == 0) for k in range(0, 400, 2)}
    table = spark.createDataFrame([(k, int(g), int(t)) for k, (g, t) in labels.items()], "doc_id long, quality int, toxic int")
    rows, first = docs.select("doc_id", "text", "lang").collect(), {}
    for r in rows:
        first[r.text or ""] = min(first.get(r.text or "", r.doc_id), r.doc_id)
    fails = {}
    for r in rows:
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[r.doc_id] = {name for name, failed in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": first[text] < r.doc_id}.items() if failed}
    expected, shapley = {}, Counter()
    parts = {r.lang or "" for r in rows}
    for part in parts:
        for order in permutations("ABCDE"):
            left, gone = [r.doc_id for r in rows if (r.lang or "") == part], []
            everyone = list(left)
            for step, letter in enumerate(order, 1):
                removed = [d for d in left if letter in fails[d]]
                redundant = sum(letter in fails[d] for d in gone)
                left, gone = [d for d in left if letter not in fails[d]], gone + removed
                shapley[part, letter] += len(removed)
                expected[part, "".join(order), step] = [
                    len(left), len(removed), redundant, sum(fails[d] == {letter} for d in everyone),
                    sum(labels.get(d, (0, 0))[0] for d in removed), sum(labels.get(d, (0, 0))[1] for d in removed)]
    got = filter_audit.audit(filter_audit.text_failures(docs, table), "ABCDE").collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == {
        k: [*v, shapley[k[0], k[1][k[2] - 1]]] for k, v in expected.items()}


def test_paths_through_the_lattice(spark):
    edges = filter_audit.lattice_edges("ABCD")
    assert len(edges) == 4 * 2 ** 3
    for letter in "ABCD":
        assert sum(orders for _, name, orders in edges if name == letter) == 24  # each order runs each filter once


def test_copies_without_an_id_or_under_one_id(spark):
    rows = [(None, "t", "en"), (None, "t", "en"), (2, "u", "en"), (2, "u", "de"), (3, "u", "de"), (4, "t", "de")]
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    failures = filter_audit.text_failures(spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels)
    copies = failures.filter(F.col("fails") >= 16).groupBy("part").agg(F.sum("n")).collect()
    assert {tuple(r) for r in copies} == {("en", 2), ("de", 1)}  # a missing id comes after all others
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit(filter_audit.text_failures(empty, labels), "ABCDE").count() == 0


# --- quality rules ----------------------------------------------------------------------------


def counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    passages = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
    often = Counter(passages)
    repeated = {k + j for k, p in enumerate(passages) if often[p] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_equal_brute_force(docs):
    judged = quality_rules.judged(docs).select("row.*", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                               "base_failed", "kept").collect()
    assert len(judged) == 400
    for r in judged:
        expected = counts(r.text)
        assert tuple(r[8:13]) == expected, r.doc_id
        assert r.base_failed == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r.kept and r.base_failed)


def test_thresholds_decide(spark):
    prose = "The report of the year is in the hands of a small team that reads and checks it with care."
    texts = {"prose": prose, "symbols": prose.replace(" ", " ### "), "capitals": prose.upper(),
             "no stop words": " ".join(f"entry{k}" for k in range(80)), "lines": "\n".join([prose] + ["Home"] * 5)}
    docs = spark.createDataFrame(list(texts.items()), "name string, text string")
    failed = {r.name: r.failed for r in quality_rules.judged(docs).select("row.name", "failed").collect()}
    assert failed == {"prose": [], "symbols": ["symbols_per_word"], "capitals": ["capital_share"],
                      "no stop words": ["stop_word_share"], "lines": ["repeated_line_share"]}
    assert quality_rules.good_documents(docs).columns == ["name", "text"]
    assert [r.name for r in quality_rules.good_documents(docs).collect()] == ["prose"]
    strict = [("words", 1000, None)]
    assert quality_rules.good_documents(docs, rules=strict).count() == 0
    assert quality_rules.judged(docs.limit(0)).count() == 0


def test_verdict_agrees_with_labels(spark, sf001):
    """The rules are set by hand, so every labelled document is held out."""
    labels = spark.read.parquet(f"{sf001}/labels.parquet").filter("toxic = 0")
    judged = quality_rules.document_quality(spark, sf001).filter("NOT base_failed").join(labels, "doc_id")
    kept = {r.quality: r.share for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.98 and kept[0] < 0.1


def test_rules_are_one_projection(docs):
    plan = quality_rules.judged(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
