from datetime import date

from tallyfold.cli import build_parser, main
from tests.builders import make_hit, jan
from tests.compare import collect_sorted_rows


def test_option_types_are_inferred_from_job_signature():
    arguments = ["hit_array_daily_upsert", "raw", "--days", "2023-03-01", "2023-03-02"]
    options = build_parser().parse_args(arguments)
    assert options.days == [date(2023, 3, 1), date(2023, 3, 2)]
    assert options.warehouse_dir is None


def test_help_includes_job_descriptions():
    assert "Nightly job" in build_parser().format_help()


def test_main_runs_job_and_writes_output(spark, sources, tmp_path):
    source_dir = sources(site_events=[make_hit(1, jan(4))])
    output_dir = str(tmp_path / "report")
    main(
        [
            "user_activity_report",
            source_dir,
            "--day",
            "2023-01-05",
            "--output",
            output_dir,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_dir), "user_id", "dim_active_daily"
    ) == [(1, True)]
