"""Social: health-and-safety, training and workforce metrics.

Facts are classified by keyword rules on the normalized label. All four
yearly marts come from one scan of the facts and one grouped aggregation
into a long table ``(mart, year, metric, value_num)``: every fact row is
routed to the marts it belongs to, partially aggregated in its task and
shuffled only as per-(mart, year, metric) partial sums. Wide tables, cards
and release checks are computed from that small long table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from verdant.functions.numbers import exact_mean, parse_plain_decimal, sql_exact_mean
from verdant.functions.rules import (
    SAFETY_GROUPS, SAFETY_KEYWORDS, SAFETY_PERCENT, SAFETY_RULES, TRAINING_CORE, TRAINING_GROUPS,
    TRAINING_KEYWORDS,
    TRAINING_HOURS, TRAINING_PARTICIPANTS, TRAINING_PER_EMPLOYEE, TRAINING_PERCENT, TRAINING_WORDS,
    WORKFORCE_PERCENT, WORKFORCE_RULES, any_keyword, match_any, match_first, sql_any_keyword,
    sql_match_first,
)
from verdant.functions.text import cut
from verdant.operators.rule_table import RULES_DDL, classify
from verdant.sources.publish import publish, publish_many
from verdant.sources.tables import Tables

DEC = DecimalType(38, 6)
MARTS = ["workforce", "hs_counts", "hs_rates", "training"]

# Wide tables: mart, then (column, metric, aggregate) per output column.
WIDE_TABLES = {
    "workforce_wide": ("workforce", [("persons", "Persons", "sum"), ("fte", "FTE", "sum")]),
    "safety_counts_wide": ("hs_counts", [("incidents", "incidents", "sum"), ("lost_days", "lost_days", "sum"),
                                         ("fatalities", "fatalities", "sum")]),
    "safety_rates_wide": ("hs_rates", [("ltir", "ltir", "mean"), ("trir", "trir", "mean"),
                                       ("severity_rate", "severity_rate", "mean")]),
    "training_wide": ("training", [("hours_total", "hours_total", "sum"),
                                   ("participants_total", "participants_total", "sum"),
                                   ("hours_per_employee", "hours_per_employee", "mean")]),
}
# Card name of each wide table, in card order.
CARDS = [("workforce", "workforce_wide"), ("hs_counts", "safety_counts_wide"),
         ("hs_rates", "safety_rates_wide"), ("training", "training_wide")]


# ---------------------------------------------------------------------------
# Classification expressions
# ---------------------------------------------------------------------------

def _label() -> Column:
    return F.lower(F.col("label_norm"))


def _value() -> Column:
    return parse_plain_decimal(F.col("value_pref"), 6)


def _group(kind: Column, groups: dict[str, str], default: str | None) -> Column:
    out = None
    for name, grp in groups.items():
        out = F.when(kind == name, F.lit(grp)) if out is None else out.when(kind == name, F.lit(grp))
    return out.otherwise(F.lit(default))


def safety_type(label: Column | None = None) -> Column:
    """Health-and-safety metric of a label, first rule wins, else other."""
    return match_first(_label() if label is None else label, SAFETY_RULES)


def training_type(label: Column | None = None) -> Column:
    """Training metric of a label: hours per employee, total hours, participants, else other."""
    label = _label() if label is None else label
    core = any_keyword(label, TRAINING_CORE)
    return (
        F.when(core & any_keyword(label, TRAINING_PER_EMPLOYEE), F.lit("hours_per_employee"))
        .when(core & any_keyword(label, TRAINING_HOURS), F.lit("hours_total"))
        .when(any_keyword(label, TRAINING_PARTICIPANTS), F.lit("participants_total"))
        .otherwise(F.lit("other"))
    )


def workforce_measure(label: Column | None = None) -> Column:
    """FTE or Persons; NULL for labels that are training, safety, percent-like or unmatched."""
    label = _label() if label is None else label
    skip = (any_keyword(label, TRAINING_KEYWORDS) | any_keyword(label, SAFETY_KEYWORDS)
            | any_keyword(label, WORKFORCE_PERCENT))
    return F.when(~skip, match_first(label, WORKFORCE_RULES, default=None))


def _usable(value: Column) -> Column:
    return F.col("year_guess").isNotNull() & (value > 0)


def classify_safety(social: DataFrame) -> DataFrame:
    """Health-and-safety rows with a metric type and group, a year and a positive value."""
    tagged = social.select(
        F.col("year_guess").alias("year"), "label_raw", "label_norm", _value().alias("value_num"),
        safety_type().alias("metric_type"), match_any(_label(), SAFETY_PERCENT).alias("is_percent_like"),
        "year_guess",
    )
    kept = tagged.filter((F.col("metric_type") != "other") & _usable(F.col("value_num")))
    return kept.select(
        "year", "label_raw", "label_norm", "value_num", "metric_type",
        _group(F.col("metric_type"), SAFETY_GROUPS, None).alias("metric_group"), "is_percent_like",
    )


def classify_training(social: DataFrame) -> DataFrame:
    """Training rows with a metric type and group, a year and a positive value."""
    tagged = social.select(
        F.col("year_guess").alias("year"), "label_raw", "label_norm", _value().alias("value_num"),
        training_type().alias("metric_type"), match_any(_label(), TRAINING_PERCENT).alias("is_percent_like"),
        any_keyword(_label(), TRAINING_WORDS).alias("_is_training"), "year_guess",
    )
    kept = tagged.filter(
        F.col("_is_training") & _usable(F.col("value_num"))
        & ~((F.col("is_percent_like") == 1) & (F.col("metric_type") == "hours_total"))
    )
    return kept.select(
        "year", "label_raw", "label_norm", "value_num", "metric_type",
        _group(F.col("metric_type"), TRAINING_GROUPS, "other").alias("metric_group"), "is_percent_like",
    )


def mart_entries(social: DataFrame, *keep: str) -> DataFrame:
    """Every fact once for each mart it counts in: ``(mart, year, metric, v)`` and the columns in ``keep``.

    The label, the value and the classes are columns of their own first, so each is worked out once for a fact.
    """
    label, s_type, t_type, measure = map(F.col, ("_label", "_safety", "_training", "_workforce"))
    typed = social.select("year_guess", _value().alias("v"), _label().alias("_label"), *keep)
    classed = typed.select(
        "year_guess", "v", safety_type(label).alias("_safety"), training_type(label).alias("_training"),
        workforce_measure(label).alias("_workforce"), any_keyword(label, TRAINING_WORDS).alias("_is_training"),
        match_any(label, TRAINING_PERCENT).alias("_is_percent"), *keep)
    usable = _usable(F.col("v"))
    s_group = _group(s_type, SAFETY_GROUPS, None)
    t_ok = F.col("_is_training") & usable & ~((F.col("_is_percent") == 1) & (t_type == "hours_total"))
    t_group = _group(t_type, TRAINING_GROUPS, "other")

    def entry(cond: Column, mart: Column, metric: Column) -> Column:
        return F.when(cond, F.struct(mart.alias("mart"), metric.alias("metric")))

    routes = F.array(
        entry(usable & (s_type != "other"),
              F.when(s_group == "count", F.lit("hs_counts")).otherwise(F.lit("hs_rates")), s_type),
        entry(t_ok & (t_group != "other"), F.lit("training"), t_type),
        entry(usable & measure.isNotNull(), F.lit("workforce"), measure),
    )
    # The outer form keeps Spark from testing for empty lists first, which would work out all classes again.
    return classed.select(
        F.col("year_guess").alias("year"), "v", *keep, F.explode_outer(F.array_compact(routes)).alias("r"),
    ).filter(F.col("r").isNotNull()).select(F.col("r.mart").alias("mart"), "year", F.col("r.metric").alias("metric"), "v", *keep)


def social_marts(social: DataFrame) -> DataFrame:
    """All four yearly marts in one pass: ``(mart, year, metric, value_num)``.

    hs_counts and workforce sum, hs_rates averages, training sums counts and
    averages hours per employee; means are sum / count rounded half away from
    zero to six places.
    """
    agg = mart_entries(social).groupBy("mart", "year", "metric").agg(F.sum("v").alias("s"), F.count("v").alias("n"))
    is_mean = (F.col("mart") == "hs_rates") | ((F.col("mart") == "training")
                                               & (F.col("metric") == "hours_per_employee"))
    return agg.select(
        "mart", "year", "metric",
        F.when(is_mean, F.try_divide(F.col("s"), F.col("n"))).otherwise(F.col("s")).cast(DEC).alias("value_num"),
    )


def mart(marts: DataFrame, name: str, metric_name: str = "metric") -> DataFrame:
    """One mart of the long social marts, with its metric column named as the mart names it."""
    return marts.filter(F.col("mart") == name).select("year", F.col("metric").alias(metric_name), "value_num")


def widen(marts: DataFrame, table: str) -> DataFrame:
    """One row per year of the mart behind ``table`` with its metrics side by side."""
    name, columns = WIDE_TABLES[table]
    rows = marts.filter(F.col("mart") == name)
    aggs = []
    for col, metric, how in columns:
        v = F.when(F.col("metric") == metric, F.col("value_num"))
        agg = F.sum(v).cast(DEC) if how == "sum" else exact_mean(v)
        aggs.append(agg.alias(col))
    return rows.groupBy("year").agg(*aggs)


def _latest_mart_year(marts: DataFrame) -> Column:
    return marts.agg(F.max("year")).scalar()


def cards_global(marts: DataFrame) -> DataFrame:
    """Card rows of every wide table that has the single latest year.

    One aggregation over the marts' rows at the latest year builds every
    card's metric columns at once; each card then expands to its metrics (a
    missing metric gives a NULL value).
    """
    y = _latest_mart_year(marts)
    latest = marts.filter(F.col("year") == y)
    aggs = []
    for card, table in CARDS:
        mart_name, columns = WIDE_TABLES[table]
        for col, metric, how in columns:
            v = F.when((F.col("mart") == mart_name) & (F.col("metric") == metric), F.col("value_num"))
            agg = F.sum(v).cast(DEC) if how == "sum" else exact_mean(v)
            aggs.append(agg.alias(f"{card}__{col}"))
    wide = latest.groupBy("mart", "year").agg(*aggs)
    per_card = None
    for card, table in CARDS:
        mart_name, columns = WIDE_TABLES[table]
        entries = F.array(*[F.struct(F.lit(col).alias("metric"), F.col(f"{card}__{col}").alias("value_num"))
                            for col, _, _ in columns])
        per_card = (F.when(F.col("mart") == mart_name, entries) if per_card is None
                    else per_card.when(F.col("mart") == mart_name, entries))
    return wide.select(F.col("mart").alias("card"), "year", F.inline(per_card)).withColumn(
        "value_pct", F.lit(None).cast(DEC))


def sections(marts: DataFrame) -> DataFrame:
    """Marts as card sections with labels cut to 150 characters (workforce 100)."""
    label = F.when(F.col("mart") == "workforce", F.substring("metric", 1, 100)).otherwise(
        F.substring("metric", 1, 150))
    return marts.select(F.col("mart").alias("section"), "year", label.alias("label"), "value_num")


def recent_by_section(marts: DataFrame, back: int) -> DataFrame:
    """Rows of each section with year in [Y - back, Y], Y the section's own latest year."""
    s = sections(marts)
    latest = F.max("year").over(Window.partitionBy("section"))
    return s.withColumn("_y", latest).filter(F.col("year").between(F.col("_y") - back, F.col("_y"))).drop("_y")


def year_flags(marts: DataFrame) -> DataFrame:
    """Per year, 0/1 flags for the marts that have rows in it."""
    flags = {"wf": "workforce", "hc": "hs_counts", "hr": "hs_rates", "tr": "training"}
    return marts.filter(F.col("year").isNotNull()).groupBy("year").agg(
        *[F.max(F.when(F.col("mart") == m, 1).otherwise(0)).alias(k) for k, m in flags.items()])


def _areas(spark: SparkSession, names: list[str], column: str) -> DataFrame:
    return spark.createDataFrame([(n, i) for i, n in enumerate(names)], f"{column} string, _pos int")


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def _marts(spark: SparkSession, base: str) -> DataFrame:
    return social_marts(Tables(spark, base).social_facts)


def safety_classified(spark: SparkSession, base: str) -> DataFrame:
    """Social facts classified as health-and-safety metrics."""
    return classify_safety(Tables(spark, base).social_facts)


def training_classified(spark: SparkSession, base: str) -> DataFrame:
    """Social facts classified as training metrics."""
    return classify_training(Tables(spark, base).social_facts)


def safety_counts(spark: SparkSession, base: str) -> DataFrame:
    """Yearly sums of incidents, lost days and fatalities."""
    return mart(_marts(spark, base), "hs_counts")


def safety_rates(spark: SparkSession, base: str) -> DataFrame:
    """Yearly means of LTIR, TRIR and severity rate."""
    return mart(_marts(spark, base), "hs_rates", "rate_metric")


def training_yearly(spark: SparkSession, base: str) -> DataFrame:
    """Yearly training hours and participants (sums) and hours per employee (mean)."""
    return mart(_marts(spark, base), "training")


def workforce_headcount(spark: SparkSession, base: str) -> DataFrame:
    """Yearly workforce in persons and full-time equivalents."""
    return mart(_marts(spark, base), "workforce", "measure")


def workforce_wide(spark: SparkSession, base: str) -> DataFrame:
    """Persons and FTE side by side per year."""
    return widen(_marts(spark, base), "workforce_wide")


def safety_counts_wide(spark: SparkSession, base: str) -> DataFrame:
    """Incidents, lost days and fatalities side by side per year."""
    return widen(_marts(spark, base), "safety_counts_wide")


def safety_rates_wide(spark: SparkSession, base: str) -> DataFrame:
    """LTIR, TRIR and severity rate side by side per year."""
    return widen(_marts(spark, base), "safety_rates_wide")


def training_wide(spark: SparkSession, base: str) -> DataFrame:
    """Training hours, participants and hours per employee side by side per year."""
    return widen(_marts(spark, base), "training_wide")


def cards_latest_global(spark: SparkSession, base: str) -> DataFrame:
    """KPI cards at the single latest year across the four wide tables."""
    return cards_global(_marts(spark, base))


def cards_latest_by_section(spark: SparkSession, base: str) -> DataFrame:
    """Latest values per section, each at its own latest year."""
    return recent_by_section(_marts(spark, base), 0)


def social_cards_handoff(spark: SparkSession, base: str) -> DataFrame:
    """Recent-years card table (each section's last five calendar years).

    Publishes it together with the four marts in conformed long shape and a
    manifest of these five datasets with their row counts.
    """
    marts = publish(_marts(spark, base), "social_marts_long")
    cards = recent_by_section(marts, 4)
    conformed = sections(marts)
    names = conformed.select(F.col("section").alias("dataset")).unionByName(cards.select(F.lit("cards").alias("dataset")))
    manifest = _areas(spark, [*MARTS, "cards"], "dataset").join(names.groupBy("dataset").count(), "dataset", "left").select(
        "dataset", F.coalesce("count", F.lit(0)).alias("row_count"))
    return publish_many({"social_conformed": conformed, "social_cards": cards,
                         "social_handoff_manifest": manifest})["social_cards"]


def year_spine(spark: SparkSession, base: str) -> DataFrame:
    """Every year present in any social wide table."""
    return _marts(spark, base).filter(F.col("year").isNotNull()).select("year").distinct()


def year_coverage(spark: SparkSession, base: str) -> DataFrame:
    """For the last fifteen years of the spine, which social wide tables have data."""
    marts = _marts(spark, base)
    flags = year_flags(marts)
    return flags.filter(F.col("year") >= _latest_mart_year(marts) - 14).select("year", "wf", "hc", "hr", "tr")


def latest_years(spark: SparkSession, base: str) -> DataFrame:
    """Latest year of each social mart; NULL for an empty one."""
    latest = _marts(spark, base).groupBy(F.col("mart").alias("area")).agg(F.max("year").alias("latest_year"))
    return _areas(spark, MARTS, "area").join(latest, "area", "left").select("area", "latest_year")


def social_latest_density(spark: SparkSession, base: str) -> DataFrame:
    """Rows each social wide table has at the shared latest year."""
    marts = _marts(spark, base)
    at_latest = marts.filter(F.col("year") == _latest_mart_year(marts)).groupBy(
        F.col("mart").alias("src")).agg(F.lit(1).cast("bigint").alias("n"))
    return _areas(spark, MARTS, "src").join(at_latest, "src", "left").select(
        "src", F.coalesce("n", F.lit(0).cast("bigint")).alias("non_nulls"))


def dataset_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Published social datasets with purpose and row count, counted in one job."""
    marts = _marts(spark, base)
    purposes = {
        "workforce_wide": "Workforce persons and FTE per year",
        "safety_counts_wide": "Incidents, lost days and fatalities per year",
        "safety_rates_wide": "LTIR, TRIR and severity rate per year",
        "training_wide": "Training hours, participants and hours per employee per year",
        "cards_latest_global": "Social KPI cards at the latest year",
    }
    frames = {name: widen(marts, name) for name in WIDE_TABLES}
    frames["cards_latest_global"] = cards_global(marts)
    out = None
    for name, frame in frames.items():
        part = frame.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset"), F.lit(purposes[name]).alias("purpose"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def social_marts_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Publish the four social marts; return them as one long table."""
    marts = publish(_marts(spark, base), "social_marts")
    publish_many({
        "safety_counts": mart(marts, "hs_counts"),
        "safety_rates": mart(marts, "hs_rates", "rate_metric"),
        "training_yearly": mart(marts, "training"),
        "workforce_headcount": mart(marts, "workforce", "measure"),
    })
    return marts


def _by_domain(spark: SparkSession, base: str) -> DataFrame:
    social = Tables(spark, base).social_facts
    return classify_safety(social).withColumn("domain", F.lit("safety")).unionByName(
        classify_training(social).withColumn("domain", F.lit("training")))


def social_metric_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Rows and summed value per safety and training metric group and type, largest first."""
    grouped = _by_domain(spark, base).groupBy("domain", "metric_group", "metric_type").agg(
        F.count(F.lit(1)).alias("rows_cnt"), F.sum("value_num").cast(DEC).alias("sum_value"))
    w = Window.partitionBy("domain").orderBy(F.col("sum_value").desc_nulls_last(),
                                             F.col("metric_group").asc_nulls_first(), "metric_type")
    return grouped.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 50).drop("_r")


def social_density(spark: SparkSession, base: str) -> DataFrame:
    """Classified safety and training rows per year and metric group."""
    return _by_domain(spark, base).groupBy("domain", "year", "metric_group").agg(
        F.count(F.lit(1)).alias("rows_cnt"))


def social_recent_marts(spark: SparkSession, base: str) -> DataFrame:
    """Safety and training mart rows of the fifteen years up to the latest classified fact."""
    social = Tables(spark, base).social_facts
    marts = social_marts(social)
    safety_anchor = F.coalesce(classify_safety(social).agg(F.max("year")).scalar(), F.lit(0))
    training_anchor = F.coalesce(classify_training(social).agg(F.max("year")).scalar(), F.lit(0))
    anchor = F.when(F.col("mart") == "training", training_anchor).otherwise(safety_anchor)
    return marts.filter(F.col("mart").isin("hs_counts", "hs_rates", "training")).filter(
        F.col("year") >= anchor - 14).select(F.col("mart").alias("section"), "year", "metric", "value_num")


def social_top_outliers(spark: SparkSession, base: str) -> DataFrame:
    """The fifty largest safety and training count facts per domain."""
    social = Tables(spark, base).social_facts
    parts = []
    for domain, classified in (("safety", classify_safety(social)), ("training", classify_training(social))):
        rows = classified.filter(F.col("metric_group") == "count")
        top = rows.orderBy(F.col("value_num").desc(), F.col("year").asc_nulls_first(),
                           F.col("metric_type").asc_nulls_first(), F.col("label_raw").asc_nulls_first()).limit(50)
        parts.append(top.select(F.lit(domain).alias("domain"), "year", F.col("metric_type").alias("metric"),
                                "value_num", cut("label_raw", 180).alias("label")))
    return parts[0].unionByName(parts[1])


def _range(value: str) -> list[Column]:
    v = F.col(value)
    return [F.min(v).cast("double").alias("min_val"),
            (F.sum(v).cast("double") / F.count(v)).alias("avg_val"),
            F.max(v).cast("double").alias("max_val")]


def social_rate_range(spark: SparkSession, base: str) -> DataFrame:
    """Minimum, mean and maximum of the safety rates and of training hours per employee."""
    social = Tables(spark, base).social_facts
    safety = mart(social_marts(social), "hs_rates", "rate_metric").groupBy(
        F.col("rate_metric").alias("metric")).agg(*_range("value_num")).select(
        F.lit("safety").alias("domain"), "metric", "min_val", "avg_val", "max_val")
    training = classify_training(social).filter(F.col("metric_type") == "hours_per_employee").agg(
        *_range("value_num")).select(F.lit("training").alias("domain"),
                                           F.lit("hours_per_employee").alias("metric"),
                                           "min_val", "avg_val", "max_val")
    return safety.unionByName(training)


def safety_rule_table(spark: SparkSession) -> DataFrame:
    """The built-in safety rules as a rule table, to be edited and tried out."""
    def pattern(keyword: str) -> str:
        text = keyword.removeprefix("^").replace("%", "[%]")
        return f"{text}%" if keyword.startswith("^") else f"%{text}%"

    return spark.createDataFrame([(k, name, pattern(word)) for k, (name, words) in enumerate(SAFETY_RULES, 1) for word in words], RULES_DDL)


def class_changes(facts: DataFrame, current: DataFrame, proposed: DataFrame) -> DataFrame:
    """Every distinct label with its class under both rule tables and the number of its facts."""
    labels = facts.groupBy("label_norm").agg(F.count("*").alias("facts"))
    both = classify(classify(labels, current, "label_norm", "current_class"), proposed, "label_norm", "proposed_class")
    return both.select("label_norm", "current_class", "proposed_class",
                       (F.col("current_class") != F.col("proposed_class")).alias("changed"), "facts")


def rule_change_impact(spark: SparkSession, base: str, current: DataFrame | None = None,
                       proposed: DataFrame | None = None) -> DataFrame:
    """What an edited rule table would change before it goes live.

    Without a proposal, one is shown that gives accident rates a class of their
    own and no longer counts "verletzung" as a sign of an incident.
    """
    current = current or safety_rule_table(spark)
    if proposed is None:
        added = spark.createDataFrame([(0, "accident_rate", "%accident rate%")], RULES_DDL)
        proposed = current.filter(F.col("pattern") != "%verletzung%").unionByName(added)
    return class_changes(Tables(spark, base).social_facts, current, proposed)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

_L = "lower(label_norm)"
_V = ("CASE WHEN regexp_full_match(trim(value_pref, ' '), '[+-]?[0-9]+(\\.[0-9]+)?') "
      "THEN TRY_CAST(trim(value_pref, ' ') AS DECIMAL(38,6)) END")
_TRAIN_TYPE = (
    f"CASE WHEN {sql_any_keyword(_L, TRAINING_CORE)} AND {sql_any_keyword(_L, TRAINING_PER_EMPLOYEE)} "
    f"THEN 'hours_per_employee' WHEN {sql_any_keyword(_L, TRAINING_CORE)} AND "
    f"{sql_any_keyword(_L, TRAINING_HOURS)} THEN 'hours_total' WHEN "
    f"{sql_any_keyword(_L, TRAINING_PARTICIPANTS)} THEN 'participants_total' ELSE 'other' END"
)

SAFETY_CLASSIFIED_SQL = f"""
SELECT year, label_raw, label_norm, value_num, metric_type,
  CASE WHEN metric_type IN ('incidents', 'lost_days', 'fatalities') THEN 'count'
       WHEN metric_type IN ('ltir', 'trir', 'severity_rate') THEN 'rate' END AS metric_group,
  is_percent_like
FROM (SELECT year_guess AS year, label_raw, label_norm, {_V} AS value_num,
        {sql_match_first(_L, SAFETY_RULES)} AS metric_type,
        CAST({sql_any_keyword(_L, SAFETY_PERCENT)} AS INTEGER) AS is_percent_like
      FROM social_facts) t
WHERE metric_type <> 'other' AND year IS NOT NULL AND value_num > 0
"""

TRAINING_CLASSIFIED_SQL = f"""
SELECT year, label_raw, label_norm, value_num, metric_type,
  CASE WHEN metric_type IN ('hours_total', 'participants_total') THEN 'count'
       WHEN metric_type = 'hours_per_employee' THEN 'rate' ELSE 'other' END AS metric_group,
  is_percent_like
FROM (SELECT year_guess AS year, label_raw, label_norm, {_V} AS value_num, {_TRAIN_TYPE} AS metric_type,
        CAST({sql_any_keyword(_L, TRAINING_PERCENT)} AS INTEGER) AS is_percent_like,
        {sql_any_keyword(_L, TRAINING_WORDS)} AS is_training
      FROM social_facts) t
WHERE is_training AND year IS NOT NULL AND value_num > 0
  AND NOT (is_percent_like = 1 AND metric_type = 'hours_total')
"""

_WORKFORCE_SQL = f"""
SELECT year_guess AS year, {_V} AS value_num,
  CASE WHEN NOT ({sql_any_keyword(_L, TRAINING_KEYWORDS)} OR {sql_any_keyword(_L, SAFETY_KEYWORDS)}
                 OR {sql_any_keyword(_L, WORKFORCE_PERCENT)})
       THEN {sql_match_first(_L, WORKFORCE_RULES, 'none')} END AS measure
FROM social_facts
"""

WORKFORCE_HEADCOUNT_SQL = f"""
SELECT year, measure, CAST(sum(value_num) AS DECIMAL(38,6)) AS value_num
FROM ({_WORKFORCE_SQL}) w
WHERE measure IS NOT NULL AND measure <> 'none' AND year IS NOT NULL AND value_num > 0
GROUP BY year, measure
"""

SAFETY_COUNTS_SQL = f"""
SELECT year, metric_type AS metric, CAST(sum(value_num) AS DECIMAL(38,6)) AS value_num
FROM ({SAFETY_CLASSIFIED_SQL}) s WHERE metric_group = 'count' GROUP BY year, metric_type
"""

SAFETY_RATES_SQL = f"""
SELECT year, metric_type AS rate_metric, {sql_exact_mean('value_num')} AS value_num
FROM ({SAFETY_CLASSIFIED_SQL}) s WHERE metric_group = 'rate' GROUP BY year, metric_type
"""

TRAINING_YEARLY_SQL = f"""
SELECT year, metric_type AS metric,
  CASE WHEN metric_group = 'rate' THEN {sql_exact_mean('value_num')}
       ELSE CAST(sum(value_num) AS DECIMAL(38,6)) END AS value_num
FROM ({TRAINING_CLASSIFIED_SQL}) t WHERE metric_group <> 'other' GROUP BY year, metric_type, metric_group
"""

SOCIAL_MARTS_SQL = f"""
SELECT 'hs_counts' AS mart, year, metric, value_num FROM ({SAFETY_COUNTS_SQL}) a
UNION ALL SELECT 'hs_rates', year, rate_metric, value_num FROM ({SAFETY_RATES_SQL}) b
UNION ALL SELECT 'training', year, metric, value_num FROM ({TRAINING_YEARLY_SQL}) c
UNION ALL SELECT 'workforce', year, measure, value_num FROM ({WORKFORCE_HEADCOUNT_SQL}) d
"""


def _wide_sql(table: str) -> str:
    name, columns = WIDE_TABLES[table]
    cols = []
    for col, metric, how in columns:
        v = f"CASE WHEN metric = '{metric}' THEN value_num END"
        cols.append(f"CAST(sum({v}) AS DECIMAL(38,6)) AS {col}" if how == "sum"
                    else f"{sql_exact_mean(v)} AS {col}")
    return (f"SELECT year, {', '.join(cols)} FROM ({SOCIAL_MARTS_SQL}) m "
            f"WHERE mart = '{name}' GROUP BY year")


WORKFORCE_WIDE_SQL = _wide_sql("workforce_wide")
SAFETY_COUNTS_WIDE_SQL = _wide_sql("safety_counts_wide")
SAFETY_RATES_WIDE_SQL = _wide_sql("safety_rates_wide")
TRAINING_WIDE_SQL = _wide_sql("training_wide")

_SECTIONS_SQL = f"""
SELECT mart AS section, year,
  CASE WHEN mart = 'workforce' THEN substr(metric, 1, 100) ELSE substr(metric, 1, 150) END AS label, value_num
FROM ({SOCIAL_MARTS_SQL}) m
"""

CARDS_LATEST_BY_SECTION_SQL = f"""
SELECT section, year, label, value_num FROM (
  SELECT *, max(year) OVER (PARTITION BY section) AS y FROM ({_SECTIONS_SQL}) s) t
WHERE year = y
"""

SOCIAL_CARDS_HANDOFF_SQL = f"""
SELECT section, year, label, value_num FROM (
  SELECT *, max(year) OVER (PARTITION BY section) AS y FROM ({_SECTIONS_SQL}) s) t
WHERE year BETWEEN y - 4 AND y
"""

YEAR_SPINE_SQL = f"SELECT DISTINCT year FROM ({SOCIAL_MARTS_SQL}) m WHERE year IS NOT NULL"

YEAR_COVERAGE_SQL = f"""
SELECT year,
  max(CASE WHEN mart = 'workforce' THEN 1 ELSE 0 END) AS wf,
  max(CASE WHEN mart = 'hs_counts' THEN 1 ELSE 0 END) AS hc,
  max(CASE WHEN mart = 'hs_rates' THEN 1 ELSE 0 END) AS hr,
  max(CASE WHEN mart = 'training' THEN 1 ELSE 0 END) AS tr
FROM ({SOCIAL_MARTS_SQL}) m
WHERE year >= (SELECT max(year) FROM ({SOCIAL_MARTS_SQL}) x) - 14
GROUP BY year
"""

LATEST_YEARS_SQL = f"""
SELECT a.area, m.latest_year
FROM (VALUES ('workforce'), ('hs_counts'), ('hs_rates'), ('training')) a(area)
LEFT JOIN (SELECT mart, max(year) AS latest_year FROM ({SOCIAL_MARTS_SQL}) x GROUP BY mart) m ON m.mart = a.area
"""

SOCIAL_LATEST_DENSITY_SQL = f"""
SELECT a.src, CAST(count(m.mart) AS BIGINT) AS non_nulls
FROM (VALUES ('workforce'), ('hs_counts'), ('hs_rates'), ('training')) a(src)
LEFT JOIN (SELECT DISTINCT mart FROM ({SOCIAL_MARTS_SQL}) x
           WHERE year = (SELECT max(year) FROM ({SOCIAL_MARTS_SQL}) y)) m ON m.mart = a.src
GROUP BY a.src
"""

SOCIAL_DENSITY_SQL = f"""
SELECT 'safety' AS domain, year, metric_group, count(*) AS rows_cnt FROM ({SAFETY_CLASSIFIED_SQL}) s
GROUP BY year, metric_group
UNION ALL
SELECT 'training', year, metric_group, count(*) FROM ({TRAINING_CLASSIFIED_SQL}) t GROUP BY year, metric_group
"""

SOCIAL_METRIC_CANDIDATES_SQL = f"""
SELECT domain, metric_group, metric_type, rows_cnt, sum_value FROM (
  SELECT *, row_number() OVER (PARTITION BY domain ORDER BY sum_value DESC NULLS LAST,
                               metric_group ASC NULLS FIRST, metric_type) AS r
  FROM (
    SELECT 'safety' AS domain, metric_group, metric_type, count(*) AS rows_cnt,
      CAST(sum(value_num) AS DECIMAL(38,6)) AS sum_value
    FROM ({SAFETY_CLASSIFIED_SQL}) s GROUP BY metric_group, metric_type
    UNION ALL
    SELECT 'training', metric_group, metric_type, count(*), CAST(sum(value_num) AS DECIMAL(38,6))
    FROM ({TRAINING_CLASSIFIED_SQL}) t GROUP BY metric_group, metric_type) g) x
WHERE r <= 50
"""

SOCIAL_RECENT_MARTS_SQL = f"""
SELECT mart AS section, year, metric, value_num FROM ({SOCIAL_MARTS_SQL}) m
WHERE (mart IN ('hs_counts', 'hs_rates')
       AND year >= coalesce((SELECT max(year) FROM ({SAFETY_CLASSIFIED_SQL}) s), 0) - 14)
   OR (mart = 'training'
       AND year >= coalesce((SELECT max(year) FROM ({TRAINING_CLASSIFIED_SQL}) t), 0) - 14)
"""

SOCIAL_TOP_OUTLIERS_SQL = f"""
SELECT * FROM (
  SELECT 'safety' AS domain, year, metric_type AS metric, value_num, substr(label_raw, 1, 180) AS label
  FROM ({SAFETY_CLASSIFIED_SQL}) s WHERE metric_group = 'count'
  ORDER BY value_num DESC, year ASC NULLS FIRST, metric_type ASC NULLS FIRST, label_raw ASC NULLS FIRST
  LIMIT 50)
UNION ALL SELECT * FROM (
  SELECT 'training', year, metric_type, value_num, substr(label_raw, 1, 180)
  FROM ({TRAINING_CLASSIFIED_SQL}) t WHERE metric_group = 'count'
  ORDER BY value_num DESC, year ASC NULLS FIRST, metric_type ASC NULLS FIRST, label_raw ASC NULLS FIRST
  LIMIT 50)
"""

SOCIAL_RATE_RANGE_SQL = f"""
SELECT 'safety' AS domain, rate_metric AS metric, CAST(min(value_num) AS DOUBLE) AS min_val,
  CAST(sum(value_num) AS DOUBLE) / count(value_num) AS avg_val, CAST(max(value_num) AS DOUBLE) AS max_val
FROM ({SAFETY_RATES_SQL}) r GROUP BY rate_metric
UNION ALL
SELECT 'training', 'hours_per_employee', CAST(min(value_num) AS DOUBLE),
  CAST(sum(value_num) AS DOUBLE) / count(value_num), CAST(max(value_num) AS DOUBLE)
FROM ({TRAINING_CLASSIFIED_SQL}) t WHERE metric_type = 'hours_per_employee'
"""

CARDS_LATEST_GLOBAL_SQL = f"""
WITH y AS (SELECT max(year) AS y FROM ({SOCIAL_MARTS_SQL}) m),
wf AS ({WORKFORCE_WIDE_SQL}), hc AS ({SAFETY_COUNTS_WIDE_SQL}),
hr AS ({SAFETY_RATES_WIDE_SQL}), tr AS ({TRAINING_WIDE_SQL})
SELECT 'workforce' AS card, year, 'persons' AS metric, persons AS value_num,
  CAST(NULL AS DECIMAL(38,6)) AS value_pct FROM wf WHERE year = (SELECT y FROM y)
UNION ALL SELECT 'workforce', year, 'fte', fte, NULL FROM wf WHERE year = (SELECT y FROM y)
UNION ALL SELECT 'hs_counts', year, 'incidents', incidents, NULL FROM hc WHERE year = (SELECT y FROM y)
UNION ALL SELECT 'hs_counts', year, 'lost_days', lost_days, NULL FROM hc WHERE year = (SELECT y FROM y)
UNION ALL SELECT 'hs_counts', year, 'fatalities', fatalities, NULL FROM hc WHERE year = (SELECT y FROM y)
UNION ALL SELECT 'hs_rates', year, 'ltir', ltir, NULL FROM hr WHERE year = (SELECT y FROM y)
UNION ALL SELECT 'hs_rates', year, 'trir', trir, NULL FROM hr WHERE year = (SELECT y FROM y)
UNION ALL SELECT 'hs_rates', year, 'severity_rate', severity_rate, NULL FROM hr WHERE year = (SELECT y FROM y)
UNION ALL SELECT 'training', year, 'hours_total', hours_total, NULL FROM tr WHERE year = (SELECT y FROM y)
UNION ALL SELECT 'training', year, 'participants_total', participants_total, NULL FROM tr
  WHERE year = (SELECT y FROM y)
UNION ALL SELECT 'training', year, 'hours_per_employee', hours_per_employee, NULL FROM tr
  WHERE year = (SELECT y FROM y)
"""

DATASET_MANIFEST_SQL = f"""
SELECT 'workforce_wide' AS dataset, count(*) AS row_count FROM ({WORKFORCE_WIDE_SQL}) a
UNION ALL SELECT 'safety_counts_wide', count(*) FROM ({SAFETY_COUNTS_WIDE_SQL}) b
UNION ALL SELECT 'safety_rates_wide', count(*) FROM ({SAFETY_RATES_WIDE_SQL}) c
UNION ALL SELECT 'training_wide', count(*) FROM ({TRAINING_WIDE_SQL}) d
UNION ALL SELECT 'cards_latest_global', count(*) FROM ({CARDS_LATEST_GLOBAL_SQL}) e
"""
