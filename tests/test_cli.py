"""Tests for the command-line interface."""

import pytest

from kumopost.catalog import discover_jobs
from kumopost.cli import main
from kumopost.sources.outputs import output_table
from tests.support.series import AS_OF, make_bar_series
from tests.support.tables import assert_same_rows, write_tables


@pytest.fixture
def small_spike_dir(tmp_path):
    return write_tables(
        tmp_path / "in",
        bars=make_bar_series("A", spike=500_000),
        listings=[("KOSPI", "A", "가")],
    )


def test_options_override_rules(spark, small_spike_dir, tmp_path):
    main(
        [
            "stock_screen",
            small_spike_dir,
            f"--as-of={AS_OF}",
            f"--out-dir={tmp_path}",
            "--volume-threshold=500000",
        ]
    )
    assert_same_rows(
        output_table(spark, tmp_path, "matches").read(), [(AS_OF, "가", "A", 950.0)]
    )


def test_accepts_list_options_and_saves_result(spark, small_spike_dir, tmp_path):
    grid_args = "--thresholds 500000 600000 --averages 5,20 --cross-windows 6 --displacements 25".split()
    main(
        [
            "screen_parameter_sweep",
            small_spike_dir,
            f"--as-of={AS_OF}",
            f"--save={tmp_path}/sweep",
            *grid_args,
        ]
    )
    saved_df = spark.read.parquet(f"{tmp_path}/sweep")
    assert_same_rows(
        saved_df, [(500_000, 5, 20, 6, 25, 1, 0), (600_000, 5, 20, 6, 25, 0, 0)]
    )


def test_as_of_option_is_required(capsys):
    with pytest.raises(SystemExit):
        main(["screen_verdicts", "somewhere"])
    assert "required: --as-of" in capsys.readouterr().err


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())
