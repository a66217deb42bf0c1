"""Tests that table writes are atomic, can be retried, and never modify existing files."""

import pytest

from crm_lake.schemas import INT, TEXT, columns
from crm_lake.sources import catalog
from crm_lake.sources.lake import read_history, read_table
from crm_lake.sources.scratch import (
    SHARED_FOLDER_SETTING,
    new_scratch_path,
    get_shared_folder,
    staging,
)
from crm_lake.sources.table import TableSpec, Table
from tests.support import (
    crash_before_writing,
    append_tables,
    checksum_files,
    frame,
    parquet_files,
    rows,
    make_history_row,
)

SCHEMA = "key string, part string, value int"
LAYOUT = TableSpec(
    "values",
    columns(key=TEXT, part=TEXT, value=INT),
    ["key"],
    folders=["part"],
    order=["key"],
)


@pytest.fixture
def table(spark, lake_dir) -> Table:
    return Table(spark, lake_dir, LAYOUT)


@pytest.fixture
def values(spark):
    return lambda **values: frame(
        spark, SCHEMA, [(key[0], "01", value) for key, value in values.items()]
    )


def read_key_values(table: Table) -> list[tuple]:
    return rows(table.read(), "key", "value")


def test_new_table_is_empty(table):
    assert not table.exists()
    assert (
        table.read().schema.names == LAYOUT.schema.names
        and read_key_values(table) == []
    )


def test_append_upsert_and_replace(table, values):
    table.append(values(a=1, a2=1, b=2, c=3, d=4))
    snapshot_df = table.read()
    table.upsert(values(b=20, e=50))
    table.replace(values(c=30, c2=31, f=60))
    table.replace(values(), keys=values(d=0))
    table.append(values(d=40, e=51))
    table.upsert(values())
    assert read_key_values(table) == [
        *[("a", 1), ("a", 1), ("b", 20), ("c", 30), ("c", 31)],
        *[("d", 40), ("e", 50), ("e", 51), ("f", 60)],
    ]
    assert rows(snapshot_df.select("part", "value").distinct()) == [
        ("01", 1),
        ("01", 2),
        ("01", 3),
        ("01", 4),
    ]


def test_replacing_only_new_keys_adds_no_join_to_read_plan(table, values):
    table.append(values(a=1))
    table.replace(values(b=2))
    assert "Join" not in table.read()._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("write", ["upsert", "replace", "rewrite"])
def test_interrupted_write_is_not_visible_and_can_be_retried(table, values, write):
    table.append(values(a=1))
    with crash_before_writing(LAYOUT.name):
        getattr(table, write)(values(a=2))
    assert read_key_values(table) == [("a", 1)]
    getattr(table, write)(values(a=2))
    assert read_key_values(table) == [("a", 2)]
    assert f"{table.path}/rows/revision=2" in table.obsolete_folders()


def test_adopted_files_are_read_in_place_and_not_modified(table, values, tmp_path):
    values(a=1, b=2).write.parquet(str(tmp_path / "plain"))
    checksums_before = checksum_files(tmp_path / "plain")
    table.adopt(str(tmp_path / "plain"))
    assert parquet_files(table.path) == []
    table.replace(values(a=10))
    assert read_key_values(table) == [("a", 10), ("b", 2)]
    assert checksum_files(tmp_path / "plain") == checksums_before
    with pytest.raises(FileExistsError):
        table.adopt(str(tmp_path / "plain"))


def test_revisions_are_compacted_only_on_demand(table, values):
    table.append(values(a=1, b=2, c=3))
    base_files = table.read().inputFiles()
    table.upsert(values(a=10, d=4))
    table.replace(values(d=40), keys=values(b=0, d=0))
    assert table.obsolete_folders() == []

    for value in (5, 6):
        table.compact_recent()
        table.upsert(values(e=value))
        assert read_key_values(table) == [("a", 10), ("c", 3), ("d", 40), ("e", value)]
    assert (
        set(base_files) <= set(table.read().inputFiles())
        and len(table.live_markers()) == 3
        and table.generation() == 0
    )
    table.compact()
    assert (
        len(read_key_values(table)) == 4
        and len(table.read().inputFiles()) == 1
        and table.generation() > 0
    )


def test_writes_take_precedence_over_files_adopted_later(table, values, tmp_path):
    values(a=1, b=2, c=3).write.parquet(str(tmp_path / "plain"))
    table.replace(values(a=10, z=0))
    table.adopt(str(tmp_path / "plain"))
    table.replace(values(b=20))
    assert read_key_values(table) == [("a", 10), ("b", 20), ("c", 3), ("z", 0)]


def test_catalog_lists_every_table_once():
    declared_names = [
        value.name for value in vars(catalog).values() if isinstance(value, TableSpec)
    ]
    assert (
        sorted(spec.name for spec in catalog.ALL_TABLES)
        == sorted(set(declared_names))
        == sorted(declared_names)
    )


def test_missing_table_is_empty_but_invalid_data_dir_raises(spark, tmp_path):
    data_dir = append_tables(
        tmp_path / "data", record_history=[make_history_row("deals", "1")]
    )
    assert read_table(spark, data_dir, catalog.RUN_REMOVALS).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_history(spark, str(tmp_path))


def test_scratch_data_uses_shared_folder_and_staging_cleans_up(spark, values):
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    assert new_scratch_path(spark, "lake").startswith(f"{shared_folder}/lake-")
    files_before = set(parquet_files(shared_folder))
    with staging(spark) as stage:
        assert rows(stage(values(a=1)), "value") == [(1,)]
        assert set(parquet_files(shared_folder)) > files_before
    assert set(parquet_files(shared_folder)) == files_before


def test_missing_shared_folder_raises_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(spark)
