"""End-to-end CLI tests, from the initial load to export."""

import pyarrow.parquet as pq
import pytest

from obsflow.cli import main
from obsflow.plans.catalog import JOBS
from tests.awkward import write_dataset
from tests.support import archive_response, body, response


def test_warehouse_lifecycle_end_to_end(spark, tmp_path, capsys):
    bodies = {
        1: body("2025-11-01"),
        2: body("2025-11-02"),
        3: body("2025-11-03", rain=-1),
    }
    tables = {
        "cities": [
            {"city": "Ash", "latitude": 1.0, "longitude": 2.0, "timezone": "UTC"}
        ],
        "api_responses": [
            response(n, text, day=f"2025-11-0{n}") for n, text in bodies.items()
        ],
        "archive_responses": [archive_response(1, body("2025-11-05"))],
    }
    root = write_dataset(tmp_path, tables)
    input_args = (
        f"--cities {root}/cities.parquet --responses {root}/api_responses.parquet"
    )

    def run_cli(command):
        exit_code = main([*command.split(), "--warehouse", f"{root}/warehouse"])
        return exit_code, capsys.readouterr().out

    def run_and_get_summary(command):
        exit_code, stdout = run_cli(command)
        return exit_code, stdout.strip().rpartition(": ")[2]

    assert run_and_get_summary(
        f"daily {input_args} --source vane --date 2025-11-01"
    ) == (0, "1 SUCCESS")
    backfill_args = (
        "--source vane --city Ash --start-date 2025-11-01 --end-date 2025-11-02"
    )
    assert run_and_get_summary(f"backfill {input_args} {backfill_args}") == (
        0,
        "1 SKIPPED, 1 SUCCESS",
    )
    assert run_and_get_summary(f"ingest {input_args}") == (1, "1 FAILED, 2 SKIPPED")
    assert run_and_get_summary("resume") == (0, "No ingest is unfinished")
    assert run_cli("compact")[0] == 0
    exit_code, stdout = run_cli("check")
    assert exit_code == 1 and "FAIL precipitation_not_negative (1)" in stdout
    assert "runs: 6 rows" in run_cli("report")[1]
    assert "weather_observations: 3 rows" in run_cli(f"export --output {root}/csv")[1]
    assert run_and_get_summary(f"rebuild --output {root}/rebuilt") == (
        1,
        "1 FAIL, 4 PASS",
    )
    assert run_cli(f"rebuild --output {root}/warehouse")[0] == 2
    assert run_and_get_summary(f"screen {input_args}") == (
        1,
        "1 QUARANTINED, 2 SKIPPED",
    )
    assert run_and_get_summary(f"upsert {input_args}") == (1, "3 updated")
    assert run_and_get_summary("repair failing-checks") == (
        0,
        "1 precipitation_not_negative",
    )
    archive_args = f"--archive {root}/archive_responses.parquet"
    assert run_and_get_summary(
        f"load-archive --cities {root}/cities.parquet {archive_args}"
    ) == (0, "1 SUCCESS")
    assert run_and_get_summary(f"recover {input_args} --source vane") == (
        0,
        "1 LIVE, 1 PENDING",
    )
    assert run_cli("verify-schema")[0] == 0


def test_live_backfill_outside_history_window_is_rejected_without_api_call(
    spark, tmp_path, capsys
):
    (tmp_path / "cities.csv").write_text(
        "city,latitude,longitude,timezone\nAsh,1,2,UTC\n"
    )
    path_args = f"--warehouse {tmp_path}/warehouse --cities {tmp_path}/cities.csv"
    backfill_args = (
        "--source vane --city Ash --start-date 2001-01-01 --end-date 2001-01-09"
    )
    assert (
        main(f"backfill {path_args} {backfill_args} --endpoint file:none".split()) == 1
    )
    stdout = capsys.readouterr().out
    assert "refused: 1 UNAVAILABLE" in stdout and stdout.endswith(": none\n")


def test_export_fails_for_nonexistent_warehouse(spark, tmp_path, capsys):
    assert (
        main(
            ["export", "--warehouse", f"{tmp_path}/typo", "--output", f"{tmp_path}/csv"]
        )
        == 2
    )
    assert "no warehouse" in capsys.readouterr().err and not any(tmp_path.iterdir())


def test_jobs_read_imported_warehouse_before_and_after_deduplication(
    spark, awkward_dir, tmp_path
):
    root = str(tmp_path / "warehouse")

    def count_duplicate_keys(input_dir, output_name):
        job_args = ["job", "duplicate_observation_keys", "--data", input_dir]
        assert main([*job_args, "--output", str(tmp_path / output_name)]) == 0
        return pq.read_table(tmp_path / output_name).num_rows

    import_args = ["import-tables", "--warehouse", root, "--data", awkward_dir]
    assert [main(import_args), main(import_args)] == [0, 2]
    assert (
        count_duplicate_keys(root, "imported")
        == count_duplicate_keys(awkward_dir, "original")
        > 0
    )
    assert main(["repair", "duplicates", "--warehouse", root]) == 0
    assert count_duplicate_keys(root, "repaired") == 0


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
