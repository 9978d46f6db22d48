"""End-to-end CLI tests, from landing a day of events to querying the warehouse."""

import pyarrow.parquet as pq
import pytest

from tests.builders import make_arrow_table, make_event
from tests.shop import EVENTS
from webmart.cli import main


@pytest.fixture
def webmart(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@name`` to a temp path and returns (status, output)."""
    pq.write_table(make_arrow_table("raw_events", EVENTS[:7]), tmp_path / "monday")
    pq.write_table(
        make_arrow_table("raw_events", [make_event(0, "typo")]), tmp_path / "tuesday"
    )

    def run(command: str, *extra_args: str) -> tuple[int, str]:
        args = [
            str(tmp_path / arg[1:]) if arg[0] == "@" else arg for arg in command.split()
        ]
        return main([*args, *extra_args]), "".join(capsys.readouterr())

    return run


def test_commands_run_end_to_end(webmart, tmp_path):
    assert webmart("land --events @monday --date 2025-03-03 --landing @in") == (0, "")
    status, output = webmart("load --dates 2025-03-03 --landing @in --warehouse @wh")
    assert status == 0 and "|2025-03-03|7 " in output
    assert webmart("build --strict --warehouse @wh")[0] == 0
    assert "14.75" in webmart("report --warehouse @wh")[1]
    assert (
        "|3  |"
        in webmart("sql --warehouse @wh", "SELECT count(*) AS n FROM fct_sessions")[1]
    )
    assert (
        "|2025-03-03|7 " in webmart("fingerprint --dates 2025-03-03 --warehouse @wh")[1]
    )
    assert "14.75" in webmart("stream channel-report --inbox @in --to @live")[1]

    webmart("export --dates 2025-03-03 --warehouse @wh --to @csv")
    (csv_path,) = tmp_path.glob("csv/event_date=2025-03-03/*.csv")
    assert len(csv_path.read_text().splitlines()) == 8

    pq.write_table(make_arrow_table("raw_events", EVENTS[:1]), tmp_path / "leaving")
    assert webmart("erase --visitors @leaving --landing @in --warehouse @wh") == (0, "")
    assert "14.75" not in webmart("report --warehouse @wh")[1]
    assert webmart("compact --warehouse @wh") == (0, "")
    assert "2025" not in webmart("stale --warehouse @wh")[1]


def test_failures_set_exit_status(webmart):
    status, output = webmart("report --warehouse @wh")
    assert status == 1 and "Nothing has been loaded" in output

    status, output = webmart("load --dates 2025-03-04 --landing @in --warehouse @wh")
    assert status == 1 and "absent" in output

    command = (
        "run-day --events @tuesday --date 2025-03-04 --landing @in --warehouse @wh"
    )
    status, output = webmart(command)
    assert status == 0 and "accepted_values" in output and "worse" in output
    status, output = webmart("build --strict --warehouse @wh")
    assert status == 1 and "skipped" in output


def test_query_writes_full_result(webmart, store_dir, tmp_path):
    assert webmart("query check_suite --output @result --show 1 --data", store_dir) == (
        0,
        "",
    )
    assert pq.read_table(tmp_path / "result").num_rows == 13
