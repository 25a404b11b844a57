"""End-to-end CLI tests, from an empty directory to published results."""

import pytest

from tests.builders import time_at, collect_sorted, sample, window
from wavegrade import schemas
from wavegrade.cli import QUERIES, main


@pytest.fixture
def wavegrade(spark, tmp_path, capsys):
    def run_cli(command: str, *args: object, status: int = 0) -> str:
        store_args = (
            []
            if command in ("query", "database")
            else ["--store", str(tmp_path / "store")]
        )
        assert main([command, *store_args, *map(str, args)]) == status
        return "".join(capsys.readouterr())

    return run_cli


def test_generate_check_process_and_panel_commands(wavegrade):
    assert "signal_anomalies" in wavegrade("create")
    assert "has 0 rows but needs at least 1" in wavegrade(
        "check", "--table", schemas.SAMPLES_TABLE, status=1
    )
    assert "no sample" in wavegrade("process", status=1)
    assert "appended 6000 samples" in wavegrade(
        "generate", "--start", "2025-03-11 08:00:00", "--seed", 1
    )
    assert "metrics_rows=12, anomaly_rows=12" in wavegrade(
        "run", "--start", "2025-03-12", "--seed", 2, "--id", "next"
    )
    assert "has 12000 rows" in wavegrade(
        "check", "--table", schemas.SAMPLES_TABLE, "--min-rows", 12000
    )
    assert "metrics_rows=0" in wavegrade("process", "--only-new")
    assert "metrics_rows=6" in wavegrade("process", "--latest")
    assert "metrics_rows=60" in wavegrade(
        "process", "--until", "2025-03-12", "--window-ms", 100
    )
    assert "has 66 rows" in wavegrade("check", "--table", schemas.METRICS_TABLE)
    assert "2025-03-11 08:00:00.1" in wavegrade(
        "panel", "snr", "--since", "2025-03-11 08:00:00.1"
    )


def test_query_command_writes_result_to_output_directory(
    spark, wavegrade, awkward_folder, tmp_path
):
    wavegrade(
        "query", "channel_coverage", awkward_folder, "--output", tmp_path / "coverage"
    )
    output_df = spark.read.parquet(str(tmp_path / "coverage"))
    assert collect_sorted(output_df) == collect_sorted(
        QUERIES["channel_coverage"](spark, awkward_folder)
    )
