"""End-to-end CLI tests, from CSV input to printed results."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests import odd_shop
from tillroll.cli import discover_jobs, main

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def exports(tmp_path):
    folder = tmp_path / "exports"
    folder.mkdir()
    for (_, file_name), lines in odd_shop.CSV_FILES.items():
        (folder / file_name).write_text("\n".join(lines), encoding="utf-8")
    return str(folder)


def test_partial_run_can_be_resumed_verified_and_queried(exports, tmp_path, capsys):
    output = str(tmp_path / "output")
    assert main(["run", exports, output, "--stage", "clean"]) == 0
    assert main(["verify", output]) == 1
    assert main(["run", exports, output, "--resume"]) == 0
    assert main(["verify", output]) == 0
    capsys.readouterr()
    assert (
        main(
            ["sql", output, "SELECT revenue FROM orders_enriched WHERE order_id = 'O1'"]
        )
        == 0
    )
    assert "35.99" in capsys.readouterr().out


def test_run_fails_and_reports_missing_feed(tmp_path, capsys):
    assert main(["run", str(tmp_path / "nothing"), str(tmp_path / "output")]) == 1
    assert "'customers' is missing" in capsys.readouterr().err


def test_job_saves_result_as_parquet(odd_dir, tmp_path):
    assert (
        main(["job", "clean_products", odd_dir, "--save", str(tmp_path / "result")])
        == 0
    )
    assert pq.read_table(tmp_path / "result").num_rows == 8


def test_job_accepts_csv_input(exports, capsys):
    assert main(["job", "kpi_monthly_revenue", exports]) == 0
    assert "Jan 2024" in capsys.readouterr().out


def test_model_job_accepts_cutoff(odd_dir, capsys):
    assert (
        main(["job", "forecast_daily_revenue", odd_dir, "--cutoff", "2025-03-01"]) == 0
    )
    assert "2025-03-01" in capsys.readouterr().out


def test_stateless_job_rejects_output_dir(odd_dir, tmp_path):
    with pytest.raises(SystemExit):
        main(["job", "clean_products", odd_dir, "--output-dir", str(tmp_path)])


def test_lists_all_jobs_with_descriptions(capsys):
    assert main(["jobs"]) == 0
    listed_jobs = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        listed_jobs.keys() == discover_jobs().keys()
        and "kpi_total_revenue" in listed_jobs
    )
