from decimal import Decimal

import pytest

from tests.compare import compare
from verdant.plans import social

CASES = [
    (social.safety_classified, social.SAFETY_CLASSIFIED_SQL),
    (social.training_classified, social.TRAINING_CLASSIFIED_SQL),
    (social.safety_counts, social.SAFETY_COUNTS_SQL),
    (social.safety_rates, social.SAFETY_RATES_SQL),
    (social.training_yearly, social.TRAINING_YEARLY_SQL),
    (social.workforce_headcount, social.WORKFORCE_HEADCOUNT_SQL),
    (social.workforce_wide, social.WORKFORCE_WIDE_SQL),
    (social.safety_counts_wide, social.SAFETY_COUNTS_WIDE_SQL),
    (social.safety_rates_wide, social.SAFETY_RATES_WIDE_SQL),
    (social.training_wide, social.TRAINING_WIDE_SQL),
    (social.cards_latest_global, social.CARDS_LATEST_GLOBAL_SQL),
    (social.cards_latest_by_section, social.CARDS_LATEST_BY_SECTION_SQL),
    (social.social_cards_handoff, social.SOCIAL_CARDS_HANDOFF_SQL),
    (social.year_spine, social.YEAR_SPINE_SQL),
    (social.year_coverage, social.YEAR_COVERAGE_SQL),
    (social.latest_years, social.LATEST_YEARS_SQL),
    (social.social_latest_density, social.SOCIAL_LATEST_DENSITY_SQL),
    (social.social_density, social.SOCIAL_DENSITY_SQL),
    (social.social_metric_candidates, social.SOCIAL_METRIC_CANDIDATES_SQL),
    (social.social_recent_marts, social.SOCIAL_RECENT_MARTS_SQL),
    (social.social_top_outliers, social.SOCIAL_TOP_OUTLIERS_SQL),
    (social.social_rate_range, social.SOCIAL_RATE_RANGE_SQL),
    (social.social_marts_refresh, social.SOCIAL_MARTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    compare(job(spark, sf001), sf001, sql)
    compare(job(spark, odd), odd, sql)


def test_dataset_manifest_counts(spark, sf001):
    out = social.dataset_manifest(spark, sf001)
    compare(out.drop("purpose"), sf001, social.DATASET_MANIFEST_SQL)
    assert out.filter("purpose is null or purpose = ''").count() == 0


def _facts(spark, rows):
    return spark.createDataFrame(rows, "year_guess int, label_raw string, label_norm string, "
                                       "value_pref string, category_norm string")


def test_classification_examples(spark):
    facts = _facts(spark, [
        (2022, "Accident rate", "accident rate", "3.5", "s"),       # first rule wins: counted
        (2022, "Fatalities", "fatalities", "0", "s"),               # zero reads as missing
        (2022, "Unfälle", "unfalle", "4", "s"),                     # folded umlaut matches
        (None, "LTIR", "ltir", "1.2", "s"),                         # no year: dropped
        (2022, "LTIR", "ltir", "1,2", "s"),                         # German decimal: not plain, dropped
        (2022, "Training participants %", "training participants %", "40", "s"),  # summed as people
        (2022, "Seminar hours", "seminar hours", "10", "s"),        # no core word: other
        (2022, "Employees (headcount)", "employees (headcount)", "100", "s"),
        (2022, "FTE", "fte", "90.5", "s"),
        (2022, "Share of employees %", "share of employees %", "5", "s"),  # percent-like: skipped
        (2022, "People trained (FTE)", "people trained (fte)", "8", "s"),  # a training keyword: not headcount
    ])
    marts = {(r.mart, r.metric): r.value_num for r in social.social_marts(facts).collect()}
    assert marts == {
        ("hs_counts", "incidents"): Decimal("7.5"),
        ("training", "participants_total"): Decimal("40"),
        ("workforce", "Persons"): Decimal("100"),
        ("workforce", "FTE"): Decimal("90.5"),
    }
    training = {(r.metric_type, r.metric_group) for r in social.classify_training(facts).collect()}
    assert training == {("participants_total", "count"), ("other", "other")}


def test_mean_rounds_half_away_from_zero(spark):
    facts = _facts(spark, [(2022, "LTIR", "ltir", "0.000001", "s"), (2022, "LTIR", "ltir", "0.000002", "s")])
    (row,) = social.social_marts(facts).collect()
    assert row.value_num == Decimal("0.000002")
