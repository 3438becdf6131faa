"""Tests for table stores, snapshots and the relational database, which always runs embedded in the test process."""

import pytest

from milepost.operators.constraints import TableSpec
from milepost.sinks.snapshots import SnapshotStore
from milepost.sinks.store import KeyedTable, TableStore
from tests.support import make_df, sorted_rows, crash_before_publishing

PARENT = TableSpec("parent", "id", times=("hour",))
CHILD = TableSpec("child", "id", dimensions={"parent_id": PARENT})


def test_readers_see_only_committed_loads(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.read("t")
    store.replace({"t": spark.range(1)})
    with crash_before_publishing(2):
        store.replace({"t": spark.range(5, 9)})
    store.append({"t": spark.range(1, 2)})
    assert sorted_rows(store.read_loads("t")) == [(0, 1), (1, 3)]
    store.replace({"t": spark.range(0)})
    assert store.read("t").columns == ["id"] and store.read("t").isEmpty()


def test_upserts_survive_compaction(spark, tmp_path):
    schema = "k string, v int"
    table = KeyedTable(spark, str(tmp_path), ["k"], schema, compact_after=2)
    assert table.read().isEmpty()
    for batch in ([("a", 1), (None, 1)], [("b", 2), (None, 2)], [("a", 3)], []):
        table.upsert(make_df(spark, batch, schema))
    assert sorted_rows(table.read()) == [("a", 3), ("b", 2), (None, 2)]
    assert len(TableStore(spark, str(tmp_path)).loads()) == 2


def test_snapshots_are_never_overwritten_and_union_by_name(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path))
    (tmp_path / "run_01").mkdir()
    assert snapshots.save(make_df(spark, [(1, "a")], "x int, y string"), "run") == "run"
    assert snapshots.save(make_df(spark, [("b",)], "y string"), "run") == "run_02"
    assert snapshots.missing(["run", "run_01", "lost"]) == ["run_01", "lost"]
    assert sorted_rows(snapshots.load(["run", "run_01", "run_02"])) == [
        (1, "a"),
        (None, "b"),
    ]
    assert snapshots.load(["lost"]) is None


@pytest.fixture
def far_west_jvm(spark):
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    timezone_class.setDefault(timezone_class.getTimeZone("America/St_Johns"))
    yield
    timezone_class.setDefault(original_timezone)
