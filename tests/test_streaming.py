import os
import tempfile

from tests.compare import bag
from verdant.plans import water
from verdant.sources.tables import Tables
from verdant.streaming import ingest
from verdant.streaming import water as water_stream


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files named part-000.parquet... in ``folder``."""
    pieces = df.randomSplit([1.0] * parts, seed=11)
    for i, p in enumerate(pieces):
        tmp = os.path.join(folder, f"_w{i}")
        p.coalesce(1).write.parquet(tmp)
        (name,) = [f for f in os.listdir(tmp) if f.endswith(".parquet")]
        os.rename(os.path.join(tmp, name), os.path.join(folder, f"part-{i:03d}.parquet"))


def _hide(folder, names):
    for n in names:
        os.rename(os.path.join(folder, n), os.path.join(folder, "_" + n))


def _show(folder, names):
    for n in names:
        os.rename(os.path.join(folder, "_" + n), os.path.join(folder, n))


def test_grid_ingest_exactly_once_across_restart(spark, odd):
    t = Tables(spark, odd)
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    _split(t.sheet_rows, src, 4)
    later = ["part-002.parquet", "part-003.parquet"]
    _hide(src, later)
    sink, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    ingest.ingest_grid_stream(spark, src, t.sheet_catalog, sink, ckpt, max_files_per_trigger=1)
    _show(src, later)
    out = ingest.ingest_grid_stream(spark, src, t.sheet_catalog, sink, ckpt, max_files_per_trigger=1)
    again = ingest.ingest_grid_stream(spark, src, t.sheet_catalog, sink, ckpt)
    expected = ingest.with_category(t.sheet_rows, t.sheet_catalog)
    assert bag(out.collect()) == bag(expected.collect())
    assert again.count() == expected.count()


def test_water_stream_matches_batch_collapse(spark, odd):
    t = Tables(spark, odd)
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    _split(t.water_facts, src, 3)
    later = ["part-002.parquet"]
    _hide(src, later)
    sink, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    water_stream.collapse_water_stream(spark, src, sink, ckpt, max_files_per_trigger=1)
    _show(src, later)
    out = water_stream.collapse_water_stream(spark, src, sink, ckpt, max_files_per_trigger=1)
    expected = water.collapse_water(water.filter_water(water.tag_water(t.water_facts)))
    assert bag(out.collect()) == bag(expected.collect())


def test_jobs_on_table_folder(spark, sf001):
    t = Tables(spark, sf001)
    first = ingest.grid_stream_ingest(spark, sf001)
    second = ingest.grid_stream_ingest(spark, sf001)
    assert first.count() == second.count() == t.sheet_rows.count()
    collapsed = water_stream.water_stream_collapse(spark, sf001)
    expected = water.collapse_water(water.filter_water(water.tag_water(t.water_facts)))
    assert bag(collapsed.collect()) == bag(expected.collect())


def test_ingest_matches_reference_sql(spark, sf001):
    from tests.compare import compare
    compare(ingest.grid_stream_ingest(spark, sf001), sf001, ingest.GRID_STREAM_INGEST_SQL)


def test_empty_source_folder_gives_empty_results(spark, odd):
    t = Tables(spark, odd)
    work = tempfile.mkdtemp(prefix="stream-test-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    grid = ingest.ingest_grid_stream(spark, src, t.sheet_catalog, os.path.join(work, "g"), os.path.join(work, "gc"))
    assert grid.count() == 0 and grid.columns == ingest.OUTPUT_COLUMNS
    coll = water_stream.collapse_water_stream(spark, src, os.path.join(work, "w"), os.path.join(work, "wc"))
    assert coll.count() == 0 and coll.columns == water_stream.RESULT_COLUMNS


def test_folder_tables_and_appended_files_are_read(spark, odd):
    t = Tables(spark, odd)
    base = tempfile.mkdtemp(prefix="stream-base-")
    t.sheet_catalog.write.parquet(os.path.join(base, "sheet_catalog.parquet"))
    for part in (t.sheet_rows.filter("row_num % 2 = 0"), t.sheet_rows.filter("row_num % 2 = 1")):
        part.write.mode("append").parquet(os.path.join(base, "sheet_rows.parquet"))
        got = ingest.grid_stream_ingest(spark, base)
        assert got.count() == Tables(spark, base).sheet_rows.count()
    for part in (t.water_facts.filter("year < 2020"), t.water_facts.filter("year >= 2020")):
        part.write.mode("append").parquet(os.path.join(base, "water_facts.parquet"))
        got = water_stream.water_stream_collapse(spark, base)
        facts = Tables(spark, base).water_facts
        assert bag(got.collect()) == bag(water.collapse_water(water.filter_water(water.tag_water(facts))).collect())
