"""Test helpers for injecting crashes and inspecting warehouse contents."""

from pathlib import Path

from tests.comparison import assert_same_rows
from webmart.plans import build
from webmart.sources import tables
from webmart.sources.warehouse import Warehouse


class Stop(Exception):
    """Raised to simulate the application being killed."""


def inject_crash_before(monkeypatch, method_name: str, table) -> None:
    """Make the next call of a warehouse method on ``table`` fail."""
    original = getattr(Warehouse, method_name)

    def crash_once(self, target, *args, **kwargs):
        if target == table:
            monkeypatch.setattr(Warehouse, method_name, original)
            raise Stop
        return original(self, target, *args, **kwargs)

    monkeypatch.setattr(Warehouse, method_name, crash_once)


def list_parquet_files(directory: str) -> set[Path]:
    return set(Path(directory.removeprefix("file:")).rglob("*.parquet"))


def assert_matches_full_build(warehouse: Warehouse) -> None:
    rebuilt = Warehouse.temporary(warehouse.spark)
    build.build_marts(warehouse.read(tables.RAW_EVENTS), rebuilt)
    for table in (*build.MARTS, tables.REJECTED_EVENTS, tables.CHECK_RESULTS):
        assert_same_rows(warehouse.read(table), rebuilt.read(table))
