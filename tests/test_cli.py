from verdant.__main__ import main


def test_cli_writes_a_result(spark, sf001, tmp_path):
    out = tmp_path / "water_by_year"
    main(["water_by_year", sf001, "--out", str(out)])
    assert spark.read.parquet(str(out)).count() > 0
