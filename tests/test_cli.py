from __future__ import annotations

import pytest

from feedgauge.cli import main
from tests.support import QUERIES, get_sample_data_dir

WEEK = "2024-09-27..2024-10-03"
WEEK_BEFORE = "2024-09-20..2024-09-26"


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command: str) -> str:
        args = command.replace("@", f"{tmp_path}/").split()
        main([*args, "--data", get_sample_data_dir("sf0.001")], spark)
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize(
    ("command", "printed"),
    [
        ("store-by-day --target @days", "row_count"),
        ("load-dumps --target @events --quarantine @bad", "ok"),
        ("summary --target @summary --as-of 2024-10-04", "2024-10-03"),
        ("import-summary --target @summary", "dimension_value"),
        ("backfill --target @summary --days 2024-09-20", "2024-09-20"),
        ("refresh --target @summary", "revision"),
        ("repair --target @summary --removed @removed", "versions"),
        ("merge-delivery --target @days --name first", "first_time"),
        (
            "report --outbox @outbox --charts @charts --as-of 2024-10-04 --language en",
            "Report for",
        ),
        (f"catch-up --outbox @outbox --run-dates {WEEK} --channel board", "board"),
        (f"ctr-test --charts @charts --period {WEEK} --pair 1 2", "diff_high"),
        (
            f"linearized-test --period {WEEK} --before {WEEK_BEFORE} --control 0 --pair 0 3",
            "linearized_likes",
        ),
        (f"power --history {WEEK_BEFORE} --audience {WEEK} --replicates 100", "active"),
        ("stream daily-kpis --folder @job", "dau"),
    ],
)
def test_commands_run_job_and_print_result(run, command, printed):
    assert printed in run(command)


def test_monitor_accepts_fitted_baselines(run):
    run(f"fit-baselines --target @fitted --history {WEEK_BEFORE}")
    output = run(
        "monitor --outbox @outbox --charts @charts --as-of 2024-10-04 --fitted @fitted"
    )
    assert "Latest" in output and "Brindle" not in output


def test_sql_files_accept_parameters(run, tmp_path):
    (tmp_path / "q.sql").write_text(
        "SELECT DISTINCT os FROM {db}.message_actions WHERE os = :os"
    )
    assert "|iOS|" in run('sql @q.sql --parameters {"os":"iOS"}')


def test_save_writes_result_and_never_overwrites_existing_path(spark, run, tmp_path):
    assert run("query weekly_kpis --save @result --show 0") == ""
    assert spark.read.parquet(str(tmp_path / "result")).count() == 7
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run("query weekly_kpis --save @result")


def test_help_describes_every_query(run, capsys):
    with pytest.raises(SystemExit):
        run("query --help")
    output = capsys.readouterr().out
    assert all(
        f"{name}\n    {query.__doc__}" in output for name, query in QUERIES.items()
    )


def test_reversed_date_range_is_a_usage_error(run):
    with pytest.raises(SystemExit):
        run("backfill --target @summary --days 2024-09-21..2024-09-20")
