import re

import pytest

from barloom import cli


@pytest.fixture
def run(spark, lake, small_data_dir, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(command: str) -> str:
        options = [
            "--lake",
            lake.root,
            "--landing",
            small_data_dir,
            "--clock",
            "2026-06-03T10:57",
        ]
        cli.main([*options, *command.split()])
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_landing_zone_to_gold(run):
    run("backfill exchange --start 2026-02-01")
    run("stream candles --once")
    run("gold momentum --timeframe 15m")
    run("gold momentum --timeframe 15m --update")
    assert "momentum/15m" in run("tables")
    assert "ORBXUQD" in run("tables --with-symbols")
    assert "close_ema_20" in run(
        "show gold/momentum/15m --size 2 --columns ts close_ema_20"
    )
    assert "null_pct" in run("profile silver/exchange --symbols ORBXUQD")
    assert "n_missing" in run("gaps silver/exchange")
    assert "ORBXUQD" in run("extent silver/exchange")
    assert "close_rebased_orbxuqd" in run(
        "chart silver/exchange --symbols ORBXUQD --rebase"
    )
    row_count = int(
        run("extent silver/exchange --symbols ORBXUQD").splitlines()[1].split()[1]
    )
    full_chart = run("chart silver/exchange --symbols ORBXUQD --points 100000")
    assert len(full_chart.splitlines()) == 1 + row_count
    assert "folders compacted" in run("compact --since 2026-06-01")
    run("compact")
    assert set(re.findall(r"(\d+) folders compacted", run("compact"))) == {"0"}


def test_print_all_rows_does_not_truncate_rows_or_cells(spark, capsys):
    cli.print_all_rows(spark.range(2_500).selectExpr("id", "repeat('x', 99) AS text"))
    assert capsys.readouterr().out.count("x" * 99) == 2_500


def test_output_option_writes_full_result_to_parquet(run, spark, tmp_path):
    run("crops")
    assert "peak_ndvi" in run("show gold/crops/harvests")
    assert "ndvi" in run("points silver/vegetation --series area_id --measures ndvi")
    assert run(f"--output {tmp_path}/report tables") == ""
    assert spark.read.parquet(f"{tmp_path}/report").count() == 4


def test_unsupported_timeframe_raises_usage_error(run):
    with pytest.raises(SystemExit):
        run("gold momentum --timeframe 1w")


def test_live_command_runs_strategies_on_both_price_feeds_and_loads_macro_feed(run):
    run("live bars macro-overlay --with-feeds --once")
    assert {"bars/5m", "macro_overlay/1h", "macro"} <= set(run("tables").split())


def test_polled_strategy_supports_revise_option(run):
    run("live fx --revise --once")
    assert "fx/1h" in run("tables")
