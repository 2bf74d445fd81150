from kerbside import cli
from kerbside.queries.quality import trip_csv_scan
from tests.comparison import assert_same_rows


def test_cli_command_cleans_up_only_its_own_intermediate_tables(
    spark, data_dir, tmp_path, monkeypatch
):
    scratch_dir = tmp_path / "scratch"
    monkeypatch.setattr(
        "kerbside.cluster.scratch.shared_folder", lambda spark: str(scratch_dir)
    )
    expected_df = trip_csv_scan(spark, data_dir)
    existing_paths = set(scratch_dir.glob("*/*"))

    cli.main(["query", data_dir, "trip_csv_scan", "--output", f"{tmp_path}/result"])
    assert existing_paths and set(scratch_dir.glob("*/*")) == existing_paths
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), expected_df)
