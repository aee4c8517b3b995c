"""Staged grid jobs: header years, number typing, emissions facts and their
sync, sheet reloads, catalog lookups and post-load checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from verdant.functions.numbers import parse_report_number, sql_parse_report_number
from verdant.functions.rules import GHG_BANNERS
from verdant.functions.text import blank_to_null, loose_key
from verdant.operators.profile import sheet_columns
from verdant.operators.grid import SHEET_KEY, VALUE_COLUMNS, header_years, unpivot_cells
from verdant.operators.sizing import broadcast_if_small
from verdant.operators.reconcile import action_counts, differs, fail_on_duplicate_keys, reconcile
from verdant.sources.publish import publish, publish_many
from verdant.sources.tables import CELL_COLUMNS, GRID_WIDTH, Tables

GHG_SHEET = "Greenhouse Gas Balance"
GHG_KEY = ["source_file", "year_label", "year", "row_num", "label"]
GRID_COLUMNS = ["sheet_name", "row_num", *CELL_COLUMNS, "source_file", "year_label"]


# ---------------------------------------------------------------------------
# Steps
# ---------------------------------------------------------------------------

def typed_values(grid: DataFrame) -> DataFrame:
    """Value cells c05, c07, c09 as ``(col_key, value_text, value_num decimal(38,4))``."""
    cells = unpivot_cells(grid, ["source_file", "sheet_name", "row_num"], VALUE_COLUMNS)
    return cells.withColumn("value_num", parse_report_number(F.col("value_text"), 4))


def ghg_facts(grid: DataFrame, units: DataFrame, sheet: str = GHG_SHEET) -> DataFrame:
    """Emissions facts: one row per matrix row and header year with text, value and unit.

    The unit is the row's own, else the override for its edition, else the
    override for every edition (year_label -1). ``units`` is a small fixed
    lookup and is broadcast after a size check.
    """
    sheets = grid.filter(F.lower(F.trim(F.col("sheet_name"))) == sheet.lower())
    headers = header_years(sheets).select(*SHEET_KEY, "header_row", "y1", "y2", "y3")
    banners = [b.lower() for b in GHG_BANNERS]
    matrix = sheets.join(headers, SHEET_KEY, "inner").filter(
        (F.col("row_num") != F.col("header_row")) & F.col("c01").isNotNull()
        & ~F.lower(F.rtrim(F.col("c01"))).isin(banners))
    pairs = F.array(*[F.struct(F.col(c).alias("value_text"), F.col(y).alias("year"))
                      for c, y in zip(VALUE_COLUMNS, ["y1", "y2", "y3"])])
    facts = matrix.select(
        "source_file", "year_label", "row_num", F.col("c01").alias("label"),
        blank_to_null(F.col("c02")).alias("unit"), F.inline(pairs),
    ).filter(F.col("year").between(2000, 2100) & F.col("value_text").isNotNull())
    sheet_units = units.filter(F.col("sheet_name") == sheet)
    per_edition = sheet_units.filter(F.col("year_label") != -1).select(
        "year_label", F.col("unit").alias("_edition_unit")).dropDuplicates(["year_label"])
    every_edition = sheet_units.filter(F.col("year_label") == -1).agg(F.max("unit")).scalar()
    with_units = facts.join(broadcast_if_small(per_edition), "year_label", "left")
    return with_units.select(
        "source_file", "year_label", "year", "row_num", "label",
        F.coalesce(F.col("unit"), F.col("_edition_unit"), every_edition).alias("derived_unit"),
        "value_text", parse_report_number(F.col("value_text"), 4).alias("value_num"),
    )


def entity(source_file: Column) -> Column:
    """The reporting entity of a workbook: its file name up to the edition (``<entity>_ESG_FY<yy>_...``)."""
    return F.regexp_replace(source_file, r"_ESG_FY[0-9]+.*$", "")


def restated_series(facts: DataFrame) -> DataFrame:
    """Emissions per fact year, label and unit, each entity's as its newest edition states them.

    Every edition restates the two years before it, so summing all editions
    would count a year up to three times. Here each entity's figure comes from
    its own newest edition that reports it, and the entities are summed. Rows
    staged twice count once.
    """
    keys = ["year", "label", "derived_unit"]
    per_edition = facts.distinct().groupBy(*keys, entity(F.col("source_file")).alias("entity"), "year_label").agg(
        F.sum("value_num").alias("value_num"))
    newest = per_edition.groupBy(*keys, "entity").agg(F.max(F.struct("year_label", "value_num")).alias("_n"))
    return newest.groupBy(*keys).agg(
        F.max("_n.year_label").alias("newest_edition"),
        F.sum("_n.value_num").cast(DecimalType(38, 4)).alias("value_num"),
        F.count("*").alias("entities"))


def replace_sheets(target: DataFrame, batch: DataFrame, loaded: DataFrame) -> DataFrame:
    """Staged grid after a reload: loaded sheets' old rows removed, the batch appended.

    ``loaded`` lists every (source_file, sheet_name) read by the load, so a
    sheet that came back empty is cleared. Sheets not loaded are untouched.
    """
    keys = loaded.select(*SHEET_KEY).distinct()
    return target.join(broadcast_if_small(keys), SHEET_KEY, "left_anti").select(*GRID_COLUMNS).unionByName(
        batch.select(*GRID_COLUMNS))


def sync_ghg(target_facts: DataFrame, source_facts: DataFrame) -> DataFrame:
    """Insert, update and delete changes between two emissions fact sets.

    Repeated rows are removed first; a key still occurring twice on one side
    fails the job.
    """
    cols = GHG_KEY + ["derived_unit", "value_text", "value_num"]
    # Partitioning on the merge key once serves the distinct (the key is a subset
    # of its columns), the duplicate check and the join: one shuffle per side.
    t = fail_on_duplicate_keys(target_facts.select(*cols).repartition(*GHG_KEY).distinct(), GHG_KEY,
                               "stored emissions facts")
    s = fail_on_duplicate_keys(source_facts.select(*cols).repartition(*GHG_KEY).distinct(), GHG_KEY,
                               "new emissions facts")

    def changed(tt: Column, ss: Column) -> Column:
        return (differs(tt["value_num"], ss["value_num"], F.lit(-999999).cast(DecimalType(38, 4)))
                | differs(tt["value_text"], ss["value_text"])
                | differs(tt["derived_unit"], ss["derived_unit"], F.lit("")))

    ch = reconcile(t, s, GHG_KEY, changed)
    take_source = F.col("action").isin("insert", "update")

    def pick(name: str) -> Column:
        return F.when(take_source, F.col(f"_s.{name}")).otherwise(F.col(f"_t.{name}"))

    return ch.select(*GHG_KEY, pick("derived_unit").alias("unit"), pick("value_text").alias("value_text"),
                     pick("value_num").alias("value_num"), "action")


def category_lookup(sheets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog category by exact name, else by trimmed lower-case name, else UNKNOWN.

    Among catalog names of one edition that normalize alike, the first in
    code-point order wins.
    """
    exact = catalog.select("year_label", "sheet_name", F.col("category").alias("_exact"))
    loose = catalog.groupBy("year_label", loose_key(F.col("sheet_name")).alias("_key")).agg(
        F.min(F.struct("sheet_name", "category")).alias("_m")).select(
        "year_label", "_key", F.col("_m.category").alias("_loose"))
    s = sheets.withColumn("_key", loose_key(F.col("sheet_name")))
    joined = s.join(exact, ["year_label", "sheet_name"], "left").join(loose, ["year_label", "_key"], "left")
    kind = F.when(F.col("_exact").isNotNull(), F.lit("exact")).when(
        F.col("_loose").isNotNull(), F.lit("normalized")).otherwise(F.lit("none"))
    return joined.select("year_label", "source_file", "sheet_name",
                         F.coalesce("_exact", "_loose", F.lit("UNKNOWN")).alias("category"), kind.alias("match_kind"))


def sheet_counts(grid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows per edition and sheet with the exact-name catalog category."""
    counts = grid.groupBy("year_label", "sheet_name").agg(F.count(F.lit(1)).alias("row_count"))
    cat = catalog.select("year_label", "sheet_name", "category")
    return counts.join(cat, ["year_label", "sheet_name"], "left").select(
        "year_label", "sheet_name", "row_count", "category", F.col("category").isNull().alias("unmatched"))


def first_sheet_rows(grid: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows, by (row_num, source_file), of each edition's first sheet by name."""
    # Distinct (edition, sheet) pairs first: a hash aggregation that shrinks the
    # grid to a few rows before the string minimum is taken.
    first = grid.select("year_label", "sheet_name").distinct().groupBy("year_label").agg(
        F.min("sheet_name").alias("sheet_name"))
    rows = grid.join(first, ["year_label", "sheet_name"], "left_semi")
    w = Window.partitionBy("year_label").orderBy("row_num", "source_file")
    return rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).select(
        "year_label", "sheet_name", "row_num", "c01", "c02", "c03", "c04", "c05", "source_file")


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------

def detect_header_years(spark: SparkSession, base: str) -> DataFrame:
    """Each sheet's year header row and the years of c05, c07 and c09."""
    return header_years(Tables(spark, base).sheet_rows)


def parse_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Value cells of the staged grid typed as decimals."""
    return typed_values(Tables(spark, base).sheet_rows)


def ghg_yearly(spark: SparkSession, base: str) -> DataFrame:
    """Greenhouse-gas balance sheets as yearly facts with resolved units."""
    t = Tables(spark, base)
    return ghg_facts(t.sheet_rows, t.sheet_units)


def ghg_restated(spark: SparkSession, base: str) -> DataFrame:
    """Emissions per fact year, label and unit from the newest edition that reports them."""
    t = Tables(spark, base)
    return restated_series(ghg_facts(t.sheet_rows, t.sheet_units))


def reloaded_grid(spark: SparkSession, base: str) -> DataFrame:
    """The staged grid after the reload, computed lazily without publishing."""
    t = Tables(spark, base)
    return replace_sheets(t.sheet_rows, t.reload_rows, t.reload_sheets)


def union_editions(spark: SparkSession, base: str) -> DataFrame:
    """The editions' grids stacked into one, with edition and catalog category; every row stays."""
    t = Tables(spark, base)
    categories = t.sheet_catalog.groupBy("year_label", "sheet_name").agg(F.min("category").alias("category"))
    rows = t.sheet_rows.select("year_label", "sheet_name", "row_num", "source_file", *CELL_COLUMNS)
    return rows.join(broadcast_if_small(categories), ["year_label", "sheet_name"], "left")


FIGURE_KEY = ["entity", "sheet_name", "label", "unit", "year"]


def stated_figures(rows: DataFrame) -> DataFrame:
    """Site figures with ``e``, the editions that state them and their values there, oldest first."""
    headers = header_years(rows).select(*SHEET_KEY, "header_row", "y1", "y2", "y3")
    pairs = F.array(*[F.struct(F.col(c).alias("cell"), F.col(y).alias("year")) for c, y in zip(VALUE_COLUMNS, ["y1", "y2", "y3"])])
    stated = rows.join(headers, SHEET_KEY).filter((F.col("row_num") != F.col("header_row")) & F.col("c01").isNotNull()).select(
        "entity", "sheet_name", F.col("c01").alias("label"), F.col("c02").alias("unit"), "year_label", F.inline(pairs))
    stated = stated.withColumn("value", parse_report_number(F.col("cell"), 4)).filter("year IS NOT NULL AND value IS NOT NULL")
    editions = stated.groupBy(*FIGURE_KEY, "year_label").agg(F.sum("value").cast(DecimalType(38, 4)).alias("value"))
    # A figure has few editions, so they fit in one sorted array.
    return editions.groupBy(*FIGURE_KEY).agg(F.array_sort(F.collect_list(F.struct("year_label", "value"))).alias("e"))


def known_totals(rows: DataFrame) -> DataFrame:
    """Totals of site figures as known at each edition: ``(as_of, sheet_name, unit, year, figures, total_value)``.

    A figure keeps its value until a later edition restates it. Each edition
    therefore changes a total only by the figures it states: these changes are
    summed first, and a total is the sum of all changes up to its edition.
    """
    change = F.transform("e", lambda x, k: F.struct(
        x["year_label"].alias("edition"), (k == 0).cast("long").alias("figures"),
        (x["value"] - F.coalesce(F.get("e", k - 1)["value"], F.lit(0))).cast(DecimalType(38, 4)).alias("value")))
    group = ["sheet_name", "unit", "year"]
    changes = (stated_figures(rows).select(*group, F.inline(change)).groupBy(*group, "edition")
               .agg(F.sum("figures").alias("figures"), F.sum("value").cast(DecimalType(38, 4)).alias("value")))
    editions = rows.agg(F.collect_set("year_label")).scalar()
    first = changes.groupBy(*group).agg(F.min("edition").alias("first"))
    # Editions without a change to a total still show it.
    spine = first.select(*group, "first", F.explode(editions).alias("edition")).filter(F.col("edition") >= F.col("first"))
    rows_there = changes.unionByName(spine.select(*group, "edition", F.lit(0).cast("long").alias("figures"),
                                                  F.lit(0).cast(DecimalType(38, 4)).alias("value")))
    per_edition = rows_there.groupBy(*group, "edition").agg(F.sum("figures").alias("figures"), F.sum("value").alias("value"))
    so_far = Window.partitionBy(*group).orderBy("edition")
    return per_edition.select(F.col("edition").alias("as_of"), *group, F.sum("figures").over(so_far).alias("figures"),
                              F.sum("value").over(so_far).cast(DecimalType(38, 4)).alias("total_value"))


def figures_as_of(spark: SparkSession, base: str) -> DataFrame:
    """Yearly totals of the site figures as each edition knew them, before later ones restated them."""
    return known_totals(Tables(spark, base).site_rows)


def restated_figures(spark: SparkSession, base: str) -> DataFrame:
    """Site figures that several editions of an entity state, and how much later ones changed them."""
    figures = stated_figures(Tables(spark, base).site_rows)
    first, last = F.col("e")[0]["value"], F.element_at("e", -1)["value"]
    changed = F.expr("size(filter(sequence(1, size(e) - 1), k -> e[k].value != e[k - 1].value))")
    return figures.filter(F.size("e") > 1).select(
        *FIGURE_KEY, F.size("e").cast("long").alias("editions"), first.alias("first_value"), last.alias("last_value"),
        (last - first).cast(DecimalType(38, 4)).alias("change"), changed.cast("long").alias("times_restated"))


def grid_reload(spark: SparkSession, base: str) -> DataFrame:
    """Replace every reloaded sheet and publish the grid, partitioned by edition, to a new folder."""
    return publish(reloaded_grid(spark, base), "staged_grid", partition_by=["year_label"])


def ghg_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Sync emissions facts of the staged grid with those of the reloaded grid.

    Writes the change set once, then the next emissions table without deleted
    rows and one row of change counts. Returns the change set.
    """
    t = Tables(spark, base)
    units = t.sheet_units
    before = ghg_facts(t.sheet_rows, units)
    after = ghg_facts(replace_sheets(t.sheet_rows, t.reload_rows, t.reload_sheets), units)
    changes = publish(sync_ghg(before, after), "ghg_changes")
    publish_many({
        "ghg_balance_yearly": changes.filter(F.col("action") != "delete").drop("action"),
        "ghg_sync_counts": action_counts(changes),
    })
    return changes


def lookup_category(spark: SparkSession, base: str) -> DataFrame:
    """Catalog category of every staged sheet, by exact then loose name, else UNKNOWN."""
    t = Tables(spark, base)
    sheets = t.sheet_rows.select("year_label", "source_file", "sheet_name").distinct()
    return category_lookup(sheets, t.sheet_catalog)


def first_sheet_sample(spark: SparkSession, base: str) -> DataFrame:
    """First ten rows of each edition's first sheet, as a post-load eyeball check."""
    return first_sheet_rows(Tables(spark, base).sheet_rows)


def load_checks(spark: SparkSession, base: str) -> DataFrame:
    """Rows per edition and sheet, marking sheets with no catalog entry.

    Also publishes the first rows of each edition's first sheet.
    """
    t = Tables(spark, base)
    publish(first_sheet_rows(t.sheet_rows), "first_sheet_sample")
    return sheet_counts(t.sheet_rows, t.sheet_catalog)


def missing_workbooks(spark: SparkSession, base: str) -> DataFrame:
    """Manifest workbooks with no listed sheet, i.e. files that were not found."""
    t = Tables(spark, base)
    return t.report_files.join(t.sheet_listing.select("file_id"), "file_id", "left_anti").select(
        "file_id", "year_label", "category", "path")


def promote_header(spark: SparkSession, base: str) -> DataFrame:
    """Row 1 as column names and a numeric or text type per sheet column (all 28 positions)."""
    return sheet_columns(Tables(spark, base).sheet_rows, all_positions=True).drop("rows")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)
# ---------------------------------------------------------------------------

def _sql_year(c: str) -> str:
    t = f"trim({c}, ' ')"
    return (f"CASE WHEN regexp_full_match({t}, '[0-9]{{4}}') AND CAST({t} AS INTEGER) BETWEEN 2000 AND 2100 "
            f"THEN CAST({t} AS INTEGER) END")


def _sql_headers(grid: str) -> str:
    return f"""
SELECT source_file, sheet_name, year_label, header_row, y1, y2, y3 FROM (
  SELECT source_file, sheet_name, year_label, row_num AS header_row, y1, y2, y3,
    row_number() OVER (PARTITION BY source_file, sheet_name ORDER BY row_num) AS r
  FROM (SELECT *, {_sql_year('c05')} AS y1, {_sql_year('c07')} AS y2, {_sql_year('c09')} AS y3 FROM {grid}) g
  WHERE (y1 IS NOT NULL)::INT + (y2 IS NOT NULL)::INT + (y3 IS NOT NULL)::INT >= 2) h
WHERE r = 1
"""


DETECT_HEADER_YEARS_SQL = _sql_headers("sheet_rows")

PARSE_NUMBERS_SQL = f"""
SELECT source_file, sheet_name, row_num, col_key, value_text, {sql_parse_report_number('value_text')} AS value_num
FROM (UNPIVOT (SELECT source_file, sheet_name, row_num, c05, c07, c09 FROM sheet_rows)
      ON c05, c07, c09 INTO NAME col_key VALUE value_text) u
"""


def _sql_ghg(grid: str) -> str:
    return f"""
WITH s AS (SELECT * FROM {grid} WHERE lower(trim(sheet_name, ' ')) = 'greenhouse gas balance'),
h AS ({_sql_headers('s')}),
m AS (SELECT s.*, h.header_row, h.y1, h.y2, h.y3 FROM s JOIN h USING (source_file, sheet_name)
      WHERE s.row_num <> h.header_row AND s.c01 IS NOT NULL
        AND lower(rtrim(s.c01, ' ')) NOT IN ('key figures', 'greenhouse gas balance (1)')),
f AS (SELECT source_file, year_label, row_num, c01 AS label, nullif(trim(c02, ' '), '') AS unit,
        v.value_text, v.year
      FROM m, LATERAL (VALUES (c05, y1), (c07, y2), (c09, y3)) v(value_text, year)),
u AS (SELECT DISTINCT year_label, unit FROM sheet_units WHERE sheet_name = 'Greenhouse Gas Balance')
SELECT f.source_file, f.year_label, f.year, f.row_num, f.label,
  coalesce(f.unit, ue.unit, (SELECT max(unit) FROM u WHERE year_label = -1)) AS derived_unit,
  f.value_text, {sql_parse_report_number('f.value_text')} AS value_num
FROM f LEFT JOIN u ue ON ue.year_label = f.year_label AND ue.year_label <> -1
WHERE f.year BETWEEN 2000 AND 2100 AND f.value_text IS NOT NULL
"""


GHG_YEARLY_SQL = _sql_ghg("sheet_rows")

_GRID_COLS = ", ".join(GRID_COLUMNS)
GRID_RELOAD_SQL = f"""
SELECT {_GRID_COLS} FROM sheet_rows s
WHERE NOT EXISTS (SELECT 1 FROM reload_sheets r WHERE r.source_file = s.source_file AND r.sheet_name = s.sheet_name)
UNION ALL SELECT {_GRID_COLS} FROM reload_rows
"""

GHG_REFRESH_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM ({_sql_ghg('sheet_rows')}) a),
s AS (SELECT DISTINCT * FROM ({_sql_ghg('(' + GRID_RELOAD_SQL + ')')}) b)
SELECT coalesce(t.source_file, s.source_file) AS source_file, coalesce(t.year_label, s.year_label) AS year_label,
  coalesce(t.year, s.year) AS year, coalesce(t.row_num, s.row_num) AS row_num, coalesce(t.label, s.label) AS label,
  CASE WHEN t.source_file IS NULL OR (s.source_file IS NOT NULL AND (
         coalesce(t.value_num, -999999) <> coalesce(s.value_num, -999999) OR t.value_text IS DISTINCT FROM s.value_text
         OR coalesce(t.derived_unit, '') <> coalesce(s.derived_unit, ''))) THEN s.derived_unit ELSE t.derived_unit END
    AS unit,
  CASE WHEN t.source_file IS NULL OR (s.source_file IS NOT NULL AND (
         coalesce(t.value_num, -999999) <> coalesce(s.value_num, -999999) OR t.value_text IS DISTINCT FROM s.value_text
         OR coalesce(t.derived_unit, '') <> coalesce(s.derived_unit, ''))) THEN s.value_text ELSE t.value_text END
    AS value_text,
  CASE WHEN t.source_file IS NULL OR (s.source_file IS NOT NULL AND (
         coalesce(t.value_num, -999999) <> coalesce(s.value_num, -999999) OR t.value_text IS DISTINCT FROM s.value_text
         OR coalesce(t.derived_unit, '') <> coalesce(s.derived_unit, ''))) THEN s.value_num ELSE t.value_num END
    AS value_num,
  CASE WHEN t.source_file IS NULL THEN 'insert' WHEN s.source_file IS NULL THEN 'delete'
       WHEN coalesce(t.value_num, -999999) <> coalesce(s.value_num, -999999)
         OR t.value_text IS DISTINCT FROM s.value_text
         OR coalesce(t.derived_unit, '') <> coalesce(s.derived_unit, '') THEN 'update' ELSE 'none' END AS action
FROM t FULL OUTER JOIN s ON t.source_file = s.source_file AND t.year_label = s.year_label AND t.year = s.year
  AND t.row_num = s.row_num AND t.label = s.label
"""

_LOOSE = "lower(regexp_replace({0}, '^[\\s ]+|[\\s ]+$', '', 'g'))"
LOOKUP_CATEGORY_SQL = f"""
WITH sheets AS (SELECT DISTINCT year_label, source_file, sheet_name FROM sheet_rows),
loose AS (SELECT year_label, k, arg_min(category, sheet_name) AS category FROM (
  SELECT *, {_LOOSE.format('sheet_name')} AS k FROM sheet_catalog) c GROUP BY year_label, k)
SELECT s.year_label, s.source_file, s.sheet_name, coalesce(e.category, l.category, 'UNKNOWN') AS category,
  CASE WHEN e.category IS NOT NULL THEN 'exact' WHEN l.category IS NOT NULL THEN 'normalized' ELSE 'none' END
    AS match_kind
FROM sheets s
LEFT JOIN sheet_catalog e ON e.year_label = s.year_label AND e.sheet_name = s.sheet_name
LEFT JOIN loose l ON l.year_label = s.year_label AND l.k = {_LOOSE.format('s.sheet_name')}
"""

LOAD_CHECKS_SQL = """
SELECT r.year_label, r.sheet_name, r.row_count, c.category, c.category IS NULL AS unmatched
FROM (SELECT year_label, sheet_name, count(*) AS row_count FROM sheet_rows GROUP BY year_label, sheet_name) r
LEFT JOIN sheet_catalog c ON c.year_label = r.year_label AND c.sheet_name = r.sheet_name
"""

FIRST_SHEET_SAMPLE_SQL = """
SELECT year_label, sheet_name, row_num, c01, c02, c03, c04, c05, source_file FROM (
  SELECT s.*, row_number() OVER (PARTITION BY s.year_label ORDER BY s.row_num, s.source_file) AS r
  FROM sheet_rows s
  JOIN (SELECT year_label, min(sheet_name) AS sheet_name FROM sheet_rows GROUP BY year_label) f
    ON f.year_label = s.year_label AND f.sheet_name = s.sheet_name) x
WHERE r <= 10
"""

MISSING_WORKBOOKS_SQL = """
SELECT file_id, year_label, category, path FROM report_files r
WHERE NOT EXISTS (SELECT 1 FROM sheet_listing l WHERE l.file_id = r.file_id)
"""

_PLAIN = "regexp_full_match(trim({0}, ' '), '[+-]?[0-9]+(\\.[0-9]+)?')"
PROMOTE_HEADER_SQL = f"""
WITH d AS (SELECT DISTINCT ON (source_file, sheet_name, row_num) * FROM sheet_rows),
cells AS (UNPIVOT (SELECT source_file, sheet_name, row_num, {', '.join(CELL_COLUMNS)} FROM d)
          ON {', '.join(CELL_COLUMNS)} INTO NAME col VALUE cell),
sheets AS (SELECT DISTINCT source_file, sheet_name FROM d),
pos AS (SELECT * FROM range(1, {GRID_WIDTH + 1}) t(position)),
stats AS (SELECT source_file, sheet_name, CAST(substr(col, 2) AS INTEGER) AS position,
            max(CASE WHEN row_num = 1 THEN cell END) AS header,
            count(*) FILTER (WHERE row_num >= 2) AS non_null,
            count(*) FILTER (WHERE row_num >= 2 AND NOT {_PLAIN.format('cell')}) AS n_text
          FROM cells GROUP BY ALL)
SELECT s.source_file, s.sheet_name, CAST(p.position AS INTEGER) AS position,
  coalesce(st.header, 'Unnamed: ' || CAST(p.position - 1 AS VARCHAR)) AS column_name,
  CASE WHEN coalesce(st.n_text, 0) = 0 THEN 'numeric' ELSE 'text' END AS col_type,
  coalesce(st.non_null, 0) AS non_null
FROM sheets s CROSS JOIN pos p
LEFT JOIN stats st ON st.source_file = s.source_file AND st.sheet_name = s.sheet_name AND st.position = p.position
"""

GHG_RESTATED_SQL = f"""
WITH f AS (SELECT DISTINCT *, regexp_replace(source_file, '_ESG_FY[0-9]+.*$', '') AS entity FROM ({GHG_YEARLY_SQL}) g),
e AS (SELECT year, label, derived_unit, entity, year_label, sum(value_num) AS value_num
      FROM f GROUP BY year, label, derived_unit, entity, year_label),
n AS (SELECT *, row_number() OVER (PARTITION BY year, label, derived_unit, entity ORDER BY year_label DESC) AS r FROM e)
SELECT year, label, derived_unit, max(year_label) AS newest_edition, CAST(sum(value_num) AS DECIMAL(38,4)) AS value_num,
       count(*) AS entities
FROM n WHERE r = 1 GROUP BY year, label, derived_unit
"""

UNION_EDITIONS_SQL = f"""
SELECT s.year_label, s.sheet_name, s.row_num, s.source_file, {', '.join('s.' + c for c in CELL_COLUMNS)}, c.category
FROM sheet_rows s
LEFT JOIN (SELECT year_label, sheet_name, min(category) AS category FROM sheet_catalog GROUP BY ALL) c
  ON c.year_label = s.year_label AND c.sheet_name = s.sheet_name
"""
