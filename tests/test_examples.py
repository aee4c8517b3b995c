"""Hand-worked examples: small made-up rows with results derived by hand."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from verdant.operators.reconcile import action_counts
from verdant.plans import governance, social, water

WATER_DDL = ("sheet_name string, category string, subcategory string, year int, row_label string, "
             "value decimal(38,6), derived_unit string")


def _water(spark, rows):
    return spark.createDataFrame(
        [("S", "Water", "x", 2023, label, None if v is None else Decimal(v), unit) for label, unit, v in rows], WATER_DDL)


def test_water_filter_and_totals(spark):
    facts = _water(spark, [
        ("Fresh water", "m³", "100"), ("Fresh water", "m3", "0"), ("Fresh water", "l", "5"),
        ("Groundwater", "m³", "100000000"), ("Groundwater", "m³", "100000001"), ("Rainwater", "m³", "-1"),
        ("Recycled share", "m³", "5"), ("Wastewater generated", "m³", "5"), ("Use per m2", "m³", "5"),
        ("Total stress index", "m³", "5"), ("Summer irrigation", "m³", "5"), ("Note on meters", "m³", "5"),
        (None, "m³", "7"),
    ])
    collapsed = water.collapse_water(water.filter_water(water.tag_water(facts)))
    rows = {r.row_label: r.value for r in collapsed.collect()}
    assert rows == {"Fresh water": Decimal("100"), "Groundwater": Decimal("100000000"), "Rainwater": None,
                    "Note on meters": Decimal("5"), None: Decimal("7")}
    assert water.sum_by_year(collapsed).first().water_m3 == Decimal("100000112")


def _social(spark, rows):
    return spark.createDataFrame([(2023, lbl, lbl, v, "s") for lbl, v in rows],
                                 "year_guess int, label_raw string, label_norm string, value_pref string, "
                                 "category_norm string")


def test_safety_examples(spark):
    facts = _social(spark, [("fatal accidents", "1"), ("fatal accidents", "0"), ("ausfalltage nach unfall", "30"),
                            ("ltrir", "2.5"), ("trir", "3"), ("accident severity", "0.4"), ("accident rate", "1.5"),
                            ("ltifr", "2")])
    got = sorted((r.label_raw, r.metric_type, r.metric_group) for r in social.classify_safety(facts).collect())
    assert got == sorted([("fatal accidents", "fatalities", "count"), ("ausfalltage nach unfall", "lost_days", "count"),
                          ("ltrir", "ltir", "rate"), ("trir", "trir", "rate"),
                          ("accident severity", "severity_rate", "rate"), ("accident rate", "incidents", "count")])


def test_training_examples(spark):
    facts = _social(spark, [("training hours per employee", "12"), ("schulungsstunden", "900"),
                            ("training hours in %", "40"), ("course participants", "50"),
                            ("share of training participants", "80"), ("seminar hours", "8"), ("people trained", "20")])
    got = sorted((r.label_raw, r.metric_type, r.metric_group) for r in social.classify_training(facts).collect())
    assert got == sorted([("training hours per employee", "hours_per_employee", "rate"),
                          ("schulungsstunden", "hours_total", "count"),
                          ("course participants", "participants_total", "count"),
                          ("share of training participants", "participants_total", "count"),
                          ("seminar hours", "other", "other")])
    marts = {(r.mart, r.metric): r.value_num for r in social.social_marts(facts).collect() if r.mart == "training"}
    assert marts == {("training", "hours_per_employee"): Decimal("12"), ("training", "hours_total"): Decimal("900"),
                     ("training", "participants_total"): Decimal("130")}


def test_governance_examples(spark):
    rows = [("women on the board in %", None, "board", "rate"), ("share of women", "%", "diversity", "count"),
            ("female share", "EUR", "diversity", "rate"), ("hinweise", None, "whistleblowing", "count"),
            ("compliance fines", "TEUR", "compliance", "amount"), ("audit fees", "€", "audit", "count"),
            ("supplier audits", None, "audit", "count"), ("lieferanten", None, "suppliers", "count"),
            ("lieferanten gesamt", None, "suppliers", None), ("onboarding training", None, "board", "count"),
            ("schulungen", None, "training", "count"), ("datenschutzverstoß", None, "incidents", "count"),
            ("privacy requests", None, "data_privacy", "count"), ("anti-corruption cases", None, "other", "count")]
    gov = spark.createDataFrame([(2024, "f", "s", lbl, Decimal("1"), unit, lbl) for lbl, unit, _, _ in rows],
                                "year int, source string, sheet string, row_label string, value_num decimal(38,6), "
                                "derived_unit string, label_norm string")
    got = {r.row_label: (r.measure_group, r.metric_type) for r in governance.classify_governance(gov).collect()}
    assert got == {lbl: (topic, kind) for lbl, _, topic, kind in rows if kind is not None}


def test_water_sync_example(spark):
    ts_old, ts_new = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)
    stored = spark.createDataFrame(
        [(i + 1, "S", "Water", "x", 2023, lbl, None if v is None else Decimal(v), "m³", ts_old)
         for i, (lbl, v) in enumerate([("a", "1"), ("b", "1"), ("c", None), (None, "3"), ("d", "1")])],
        "water_yearly_id bigint, sheet_name string, category string, subcategory string, year int, "
        "row_label string, value decimal(38,6), derived_unit string, load_dts timestamp")
    facts = _water(spark, [("a", "m³", "1"), ("b", "m³", "2"), ("c", "m³", "0"), ("", "m³", "4"), ("e", "m³", "5")])
    changes = water.sync_water(stored, water.refresh_source(facts), F.lit(ts_new)).cache()
    got = {r.row_label: (r.action, r.value, r.load_dts) for r in changes.collect()}
    assert got == {"a": ("none", Decimal("1"), ts_old), "b": ("update", Decimal("2"), ts_new),
                   "c": ("none", None, ts_old), None: ("update", Decimal("4"), ts_new),
                   "d": ("delete", Decimal("1"), ts_old), "e": ("insert", Decimal("5"), ts_new)}
    counts = action_counts(changes).first()
    assert (counts.inserted, counts.updated, counts.deleted) == (1, 2, 1)
    again = water.sync_water(changes.filter("action != 'delete'").drop("action"), water.refresh_source(facts),
                             F.lit(ts_new))
    counts = action_counts(again).first()
    assert (counts.inserted, counts.updated, counts.deleted) == (0, 0, 0)


def _grid(spark, rows):
    from verdant.sources.tables import CELL_COLUMNS, GRID_DDL
    out = []
    for sheet, edition, source, row_num, cells in rows:
        out.append((sheet, row_num, *(list(cells) + [None] * (len(CELL_COLUMNS) - len(cells))), source, edition))
    return spark.createDataFrame(out, GRID_DDL)


def test_unit_resolution(spark):
    from verdant.plans import grid
    header = ["Label", "Unit", None, None, "2021", None, "2022", None, "2023"]
    rows = []
    for edition, source in ((2024, "e24.xlsx"), (2023, "e23.xlsx")):
        rows += [("Greenhouse Gas Balance", edition, source, 1, header),
                 ("Greenhouse Gas Balance", edition, source, 2, ["Scope 1", "kg", None, None, "1"]),
                 ("Greenhouse Gas Balance", edition, source, 3, ["Scope 2", "  ", None, None, "2"])]
    units = spark.createDataFrame([("Greenhouse Gas Balance", 2024, "kt"), ("Greenhouse Gas Balance", -1, "t")],
                                  "sheet_name string, year_label int, unit string")
    got = {(r.year_label, r.label): r.derived_unit for r in grid.ghg_facts(_grid(spark, rows), units).collect()}
    assert got == {(2024, "Scope 1"): "kg", (2024, "Scope 2"): "kt", (2023, "Scope 1"): "kg", (2023, "Scope 2"): "t"}


def test_catalog_two_entries_for_one_key(spark):
    from verdant.plans import catalog
    empty = spark.createDataFrame([], "sheet_id bigint, year_label int, sheet_name string, category string, "
                                      "source_file string, created_at timestamp, updated_at timestamp")
    entries = spark.createDataFrame([(1, 2024, "Energy", "Environment", "f.xlsx"), (2, 2024, "Energy", "Social", "f.xlsx")],
                                    "seq bigint, year_label int, sheet_name string, category string, source_file string")
    ts = F.lit(dt.datetime(2026, 1, 1))
    after = catalog.upsert_catalog(empty, entries, ts).collect()
    assert [(r.category, r.action) for r in after] == [("Social", "insert")]
    first = {r.category: (r.inserted, r.updated, r.unchanged) for r in catalog.upsert_summary(empty, entries).collect()}
    assert first == {"Environment": (1, 0, 0), "Social": (0, 1, 0)}
    stored = spark.createDataFrame([tuple(r)[:-1] for r in after], empty.schema)
    rerun = {r.category: (r.inserted, r.updated, r.unchanged) for r in catalog.upsert_summary(stored, entries).collect()}
    assert rerun == {"Environment": (0, 1, 0), "Social": (0, 1, 0)}


def _marts(spark, rows):
    return spark.createDataFrame([(m, y, k, Decimal(v)) for m, y, k, v in rows],
                                 "mart string, year int, metric string, value_num decimal(38,6)")


def test_cards_with_staggered_years(spark):
    marts = _marts(spark, [("workforce", 2024, "Persons", "10"), ("workforce", 2023, "FTE", "9"),
                           ("hs_counts", 2023, "incidents", "1"), ("hs_rates", 2023, "ltir", "2"),
                           ("training", 2023, "hours_total", "5")])
    global_cards = sorted((r.card, r.metric, r.value_num) for r in social.cards_global(marts).collect())
    assert global_cards == [("workforce", "fte", None), ("workforce", "persons", Decimal("10"))]
    by_section = {r.section for r in social.recent_by_section(marts, 0).collect()}
    assert by_section == {"workforce", "hs_counts", "hs_rates", "training"}


def test_last_five_is_a_calendar_range(spark):
    marts = _marts(spark, [("hs_counts", y, "incidents", "1") for y in (2018, 2019, 2020, 2024)])
    assert sorted(r.year for r in social.recent_by_section(marts, 4).collect()) == [2020, 2024]


def test_reload_replaces_clears_and_keeps(spark):
    from verdant.plans import grid
    stored = _grid(spark, [("A", 2024, "f.xlsx", 1, ["old a"]), ("B", 2024, "f.xlsx", 1, ["old b"]),
                           ("C", 2024, "f.xlsx", 1, ["old c"])])
    batch = _grid(spark, [("A", 2024, "f.xlsx", 1, ["new a"]), ("A", 2024, "f.xlsx", 2, ["new a2"])])
    loaded = spark.createDataFrame([("f.xlsx", "A"), ("f.xlsx", "B")], "source_file string, sheet_name string")
    got = sorted((r.sheet_name, r.c01) for r in grid.replace_sheets(stored, batch, loaded).collect())
    assert got == [("A", "new a"), ("A", "new a2"), ("C", "old c")]
