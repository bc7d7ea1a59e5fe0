import json
import shlex

import pytest
from parcelbook.cli import REPORTS, Commands, parse_arguments
from parcelbook.jobs.loads import initialise
from parcelbook.storage.warehouse import Warehouse
from tests.records import claim, header, line, marking, position, values


@pytest.fixture
def command(spark):
    def run_command(command_line: str) -> None:
        args = parse_arguments(shlex.split(command_line))
        args.command(Commands(spark, args))

    return run_command


def test_invalid_arguments_exit_with_descriptive_error(command):
    with pytest.raises(SystemExit, match="--warehouse"):
        command("init")
    with pytest.raises(SystemExit, match="no parameter weeks"):
        command("report stock_cover --set weeks 4")


@pytest.fixture(scope="module")
def empty_warehouse(spark):
    warehouse = Warehouse.temporary(spark)
    initialise(warehouse)
    return warehouse


@pytest.mark.parametrize("name", REPORTS)
def test_report_runs_on_empty_input(
    spark, command, land, empty_warehouse, tmp_path, name
):
    path_args = f"--landing {land.location} --warehouse {empty_warehouse.location}"
    command(f"{path_args} report {name} --output {tmp_path}/result")
    expected_row_counts = {"open_order_backlog": 2 * 731, "source_column_profile": 44}
    assert spark.read.parquet(f"{tmp_path}/result").count() == expected_row_counts.get(
        name, 0
    )
