from datetime import date

import pytest

from tallyhouse import cli
from tallyhouse.sources.warehouse import Warehouse
from tests.support import append_input_files, collect_sorted


@pytest.mark.parametrize("arguments", [[], *([name] for name in cli.JOBS)], ids=str)
def test_every_job_has_help(arguments, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([*arguments, "--help"])
    assert exc_info.value.code == 0
    assert "usage: tallyhouse" in capsys.readouterr().out


def test_report_parses_typed_options_and_writes_to_output_dir(
    spark, samples, output_dir, capsys
):
    cli.main(
        [
            "car_monthly_price",
            f"{samples}/sf0.01",
            "--year",
            "2019",
            "--output-dir",
            output_dir,
        ]
    )
    assert "2019" in capsys.readouterr().out
    assert (
        collect_sorted(Warehouse(spark, output_dir).read("car_monthly_price"), "year")
        == [(2019,)] * 12
    )


def test_explain_prints_plan_without_running_report(samples, capsys):
    cli.main(
        [
            "food_dishes_by_prefix",
            f"{samples}/sf0.001",
            "--prefix",
            "sup",
            "--explain",
            "--show",
            "0",
        ]
    )
    assert "StringStartsWith(name,sup)" in capsys.readouterr().out


@pytest.mark.parametrize(
    "job", ["food_report_run", "food_logs_by_date", "hr_staff_load"]
)
def test_today_option_defaults_to_current_date_and_can_be_overridden(job):
    start_date = date.today()
    arguments = [job, "input", "--output-dir", "output"]
    assert start_date <= cli.build_parser().parse_args(arguments).today <= date.today()
    assert cli.build_parser().parse_args(
        [*arguments, "--today", "2021-12-30"]
    ).today == date(2021, 12, 30)


def test_config_fields_are_exposed_as_options(spark, inbox, output_dir):
    for order_id in (1, 2):
        append_input_files(
            inbox, order_statuses=[{"order_id": order_id, "status_id": 1}]
        )
    cli.main(
        [
            "food_order_status_stream",
            inbox,
            "--output-dir",
            output_dir,
            "--files-per-batch",
            "1",
            "--show",
            "0",
        ]
    )
    assert Warehouse(spark, output_dir).marks["stream"].endswith("batch 1")


def test_job_that_writes_tables_requires_output_dir(capsys):
    with pytest.raises(SystemExit):
        cli.main(["hr_month_close", "input", "--start", "2023-09-01"])
    assert "--output-dir" in capsys.readouterr().err
