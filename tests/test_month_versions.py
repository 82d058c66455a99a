"""The versioned resale table and its log. Batches and sales are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from flatlake.plans import loads
from flatlake.schemas import RESALE_COLUMNS, RESALE_SCHEMA
from flatlake.sinks.versions import MonthVersions

AS_OF = "2020-04-10"


def month(n: int) -> dt.date:
    return dt.date(2020, n, 1)


@pytest.fixture
def load(spark, tmp_path):
    versions = MonthVersions(spark, str(tmp_path / "resale"))

    def run(*batches: tuple[str, int, list[int]]) -> MonthVersions:
        """Load batches given as name, hour of landing and the months of their rows."""
        listed = [(name, *name.split("_"), dt.datetime(2020, 5, 1, hour)) for name, hour, _ in batches]
        rows = [(name, month(m), "BEDOK") for name, _, months in batches for m in months]
        frame = spark.createDataFrame(rows, "batch string, month date, town string")
        rest = {f.name: F.lit(None).cast(f.dataType) for f in RESALE_SCHEMA if f.name not in ("month", "town")}
        versions.load(spark.createDataFrame(listed, "batch string, lo string, hi string, batch_time timestamp"),
                      frame.withColumns(rest).select("batch", *RESALE_COLUMNS), AS_OF)
        return versions

    return run


def held(versions: MonthVersions) -> list[int]:
    return sorted(r.month.month for r in versions.read().collect())


def log(versions: MonthVersions) -> list[tuple]:
    rows = versions.log().select("run", "batch", F.month("month"), "rows_before", "rows_after").collect()
    return sorted(map(tuple, rows))


def test_newer_batch_empties_a_month(load):
    old, new = ("2020-01_2020-03", 1, [1, 1, 2, 3, 5]), ("2020-02_2020-04", 2, [3, 3, 4])
    versions = load(old)
    assert held(versions) == [1, 1, 2, 3]
    assert held(load(new)) == [1, 1, 3, 3]
    expected = [(1, old[0], 1, 0, 2), (1, old[0], 2, 0, 1), (1, old[0], 3, 0, 1), (2, new[0], 2, 1, 0), (2, new[0], 3, 1, 2)]
    assert log(versions) == expected
    # Loaded again, and an older batch that arrives late: nothing changes.
    load(old, new)
    load(("2020-02_2020-03", 0, [2, 3]))
    assert log(versions) == expected and held(versions) == [1, 1, 3, 3]
    # The same batch, landed again later with other rows.
    assert held(load((old[0], 3, [2]))) == [2]


def test_rows_without_a_log_entry_are_not_read(load, monkeypatch):
    versions = load(("2020-01_2020-02", 1, [1, 2]))
    before = log(versions)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        # Counting follows the write of the rows.
        patch.setattr(F, "lag", stop)
        with pytest.raises(KeyboardInterrupt):
            load(("2020-01_2020-02", 2, [1, 1, 1]))
    assert log(versions) == before and held(versions) == [1, 2]
    assert held(load(("2020-01_2020-02", 3, [2, 2]))) == [2, 2]


def test_log_agrees_with_the_rebuilt_table(spark, small_dir, tmp_path):
    rows = loads.resale_month_replacements(spark, small_dir, str(tmp_path)).collect()
    last = {}
    for r in sorted(rows):
        assert r.rows_before == last.get(r.month, 0)
        last[r.month] = r.rows_after
    rebuilt = loads.resale_lake_rebuild(spark, small_dir, str(tmp_path / "rebuilt"))
    assert {m: n for m, n in last.items() if n} == {r[0]: r[1] for r in rebuilt.groupBy("month").count().collect()}
    table = MonthVersions(spark, f"{tmp_path}/resale").read()
    assert table.exceptAll(rebuilt).isEmpty() and rebuilt.exceptAll(table).isEmpty()
    assert loads.resale_month_replacements(spark, small_dir, str(tmp_path)).count() == len(rows)
