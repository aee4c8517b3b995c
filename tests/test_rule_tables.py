"""Rule tables, table constraints and catalog suggestions on small rows made up for the tests."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from verdant.operators.constraints import breaking_rows, broken_counts
from verdant.operators.rule_table import RULES_DDL, classify
from verdant.plans import catalog, social
from verdant.sources.tables import Tables


def test_patterns_priorities_and_ties(spark):
    labels = ["Accident Rate (LTIR)", "share in %", "share in p", "a.b", "axb", "line one\nrate", "abc", "abcd", None, ""]
    rules = spark.createDataFrame(
        [(2, "rate", "%RATE%"), (1, "ltir", "%ltir%"), (3, "percent", "%[%]"), (3, "dot", "a.b"), (4, "short", "a_c"),
         (3, "b-class", "abcd"), (3, "a-class", "abc%d")], RULES_DDL)
    rows = spark.createDataFrame([(x,) for x in labels], "label string")
    got = {r.label: r.found for r in classify(rows, rules, "label", "found").collect()}
    assert got == dict(zip(labels, ["ltir", "percent", "other", "dot", "other", "rate", "short", "a-class", "other", "other"], strict=True))
    assert {r.found for r in classify(rows, rules.limit(0), "label", "found").collect()} == {"other"}


def test_built_in_rules_as_a_table_give_the_same_classes(spark, sf001):
    facts = Tables(spark, sf001).social_facts
    rules = social.safety_rule_table(spark)
    built_in = {r.label_norm: r.metric for r in facts.select("label_norm", social.safety_type().alias("metric")).distinct().collect()}
    same = social.class_changes(facts, rules, rules.orderBy(F.desc("pattern"))).collect()
    assert {r.label_norm: r.current_class for r in same} == built_in
    assert not any(r.changed for r in same)
    assert sum(r.facts for r in same) == facts.count()


def test_edited_rules_move_their_labels_only(spark):
    facts = spark.createDataFrame([("accident rate",), ("verletzung",), ("verletzung",), ("accident",), (None,)], "label_norm string")
    rules = social.safety_rule_table(spark)
    edited = rules.filter("pattern != '%verletzung%'").unionByName(spark.createDataFrame([(0, "accident_rate", "%accident rate%")], RULES_DDL))
    got = {tuple(r) for r in social.class_changes(facts, rules, edited).collect()}
    assert got == {("accident rate", "incidents", "accident_rate", True, 1), ("verletzung", "incidents", "other", True, 2),
                   ("accident", "incidents", "incidents", False, 1), (None, "other", "other", False, 1)}


def test_constraints_count_and_list_breaking_rows(spark):
    table = spark.createDataFrame([(1, "a", "x"), (1, None, "x"), (2, "", "long"), (2, None, "y"), (3, "b", None)], "id int, name string, kind string")
    rules = [("not_null", "name", None), ("too_long", "kind", 3), ("bad_value", "kind", ["x", "long"]), ("unique", "id", None), ("unique", "id,name", None)]
    got = {(r.rule, r.checked): r.broken for r in broken_counts(table, rules).collect()}
    assert got == {("not_null", "name"): 2, ("too_long", "kind"): 1, ("bad_value", "kind"): 1, ("unique", "id"): 4, ("unique", "id,name"): 2}
    assert Counter((r.rule, r.checked) for r in breaking_rows(table, rules).collect()) == got
    assert {r.broken for r in broken_counts(table.limit(0), rules).collect()} == {0}


def test_stored_tables_are_checked_together(spark, odd):
    rows = catalog.stored_table_checks(spark, odd).collect()
    assert len({tuple(r)[:3] for r in rows}) == len(rows) == 29
    grid = Tables(spark, odd).sheet_rows.groupBy("source_file", "sheet_name", "row_num").count().filter("count > 1").agg(F.sum("count")).first()[0]
    assert {r.table_name: r.broken for r in rows}["sheet_rows"] == (grid or 0)


def test_suggestions_equal_comparing_all_names(spark, sf001):
    def pieces(name):
        name = name.strip(" ").lower()
        return {name[k:k + 3] for k in range(max(len(name) - 2, 1))}

    entries = Tables(spark, sf001).sheet_catalog.collect()
    got = catalog.unmatched_sheet_suggestions(spark, sf001).collect()
    assert got
    for r in got:
        def rank(e):
            a, b = pieces(r.sheet_name), pieces(e.sheet_name)
            return -len(a & b) / len(a | b), abs(e.year_label - r.year_label), -e.year_label, e.sheet_name
        best = min(entries, key=rank)
        expected = (best.sheet_name, best.year_label, best.category) if rank(best)[0] else (None, None, None)
        assert (r.suggested_name, r.suggested_year, r.category) == expected and abs(r.score + rank(best)[0]) < 1e-12
