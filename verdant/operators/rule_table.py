"""Keyword rules kept as a table, so that editing a row changes the classification.

A rule is a row ``(priority, class, pattern)``. A pattern must fit the whole
label, ignoring case: ``%`` stands for any text, ``_`` for one character and
``[%]`` for a percent sign. The lowest priority number wins, then the class
first in code-point order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES_DDL = "priority int, class string, pattern string"
PERCENT = "\x01"  # stands for a literal percent sign while wildcards are replaced


def pattern_regex(pattern: Column) -> Column:
    """The regular expression that fits the lower-cased labels of a rule."""
    text = F.replace(F.lower(pattern), F.lit("[%]"), F.lit(PERCENT))
    text = F.regexp_replace(text, r"([\\.^$|?*+(){}\[\]])", r"\\$1")
    text = F.replace(F.replace(text, F.lit("%"), F.lit(".*")), F.lit("_"), F.lit("."))
    return F.concat(F.lit(r"(?s)\A"), F.replace(text, F.lit(PERCENT), F.lit("%")), F.lit(r"\z"))


def classify(labels: DataFrame, rules: DataFrame, label: str, to: str, default: str = "other") -> DataFrame:
    """``labels`` with the class of ``label`` in column ``to``.

    The rules travel to every task as one sorted array, so labels are matched
    where they are, without a join. Patterns are compiled for each label:
    classify distinct labels rather than facts.
    """
    ranked = rules.agg(F.sort_array(F.collect_list(
        F.struct("priority", "class", pattern_regex(F.col("pattern")).alias("regex"))))).scalar()
    matching = F.filter(F.col("rule_list"), lambda r: F.regexp(F.lower(F.col(label)), r["regex"]))
    return (labels.withColumn("rule_list", ranked)
            .withColumn(to, F.coalesce(F.get(matching, F.lit(0))["class"], F.lit(default))).drop("rule_list"))
