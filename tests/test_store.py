"""Tests for versioned table storage, input tables and the shared checkpoint directory."""

from __future__ import annotations

from datetime import date
from math import inf
from pathlib import Path

import pyarrow as pa
import pytest

from quotemill import workspace
from quotemill.sources import store, versions
from quotemill.sources.panels import flatten_panels
from quotemill.sources.store import CsvTable, ParquetTable
from quotemill.sources.tables import MissingColumnsError, read_closes
from quotemill.workspace import ScratchSpace, materialize, create_small_df
from tests.awkward import SPECIAL_CHARS_SYMBOL, write_tables
from tests.compare import assert_same_rows

KEY_VALUE_SCHEMA = "key int, value string"


@pytest.fixture
def pairs(spark, tmp_path) -> ParquetTable:
    return ParquetTable(spark, str(tmp_path / "with space"), KEY_VALUE_SCHEMA, ["key"])


def changes(spark, **key_by_value: int):
    """Build a change set from ``value=key`` arguments; ``gone=key`` marks the key as deleted."""
    rows = [(key, value, value == "gone") for value, key in key_by_value.items()]
    return create_small_df(spark, rows, f"{KEY_VALUE_SCHEMA}, _deleted boolean")


def test_upserts_insert_update_and_delete_across_compactions(spark, pairs, monkeypatch):
    monkeypatch.setattr(store, "MAX_CHANGE_SETS", 2)
    steps = [
        ({"a": 1, "b": 2}, {1: "a", 2: "b"}),
        ({"c": 2, "d": 3}, {1: "a", 2: "c", 3: "d"}),
        ({"gone": 3, "e": 2}, {1: "a", 2: "e"}),
        ({"gone": 1, "f": 3}, {2: "e", 3: "f"}),
        ({"gone": 9}, {2: "e", 3: "f"}),
    ]
    for change_set, expected in steps:
        pairs.upsert(changes(spark, **change_set))
        assert sorted(pairs.read().collect()) == list(expected.items())
    assert [version.number for version in pairs.versions()] == [3, 4]


def test_synchronize_writes_only_changed_rows(spark, pairs):
    pairs.synchronize(
        create_small_df(
            spark, [(1, "a"), (2, None), (3, "c"), (9, "z")], KEY_VALUE_SCHEMA
        )
    )
    source_df = create_small_df(
        spark, [(1, None), (2, None), (4, "d")], KEY_VALUE_SCHEMA
    )
    pairs.synchronize(source_df, part=lambda df: df.filter("key < 9"))
    assert dict(pairs.read().collect()) == {1: None, 2: None, 4: "d", 9: "z"}
    written_df = spark.read.parquet(pairs.versions()[-1].path)
    assert sorted(row.key for row in written_df.collect()) == [1, 3, 4]


def test_reading_change_sets_requires_key_columns(spark, pairs):
    pairs.upsert(changes(spark, a=1))
    pairs.upsert(changes(spark, b=1))
    with pytest.raises(ValueError, match="name its keys"):
        ParquetTable(spark, pairs.path).read()


def test_upsert_is_idempotent_per_version(spark, pairs):
    pairs.upsert(changes(spark, a=1), version=0)
    pairs.upsert(changes(spark, b=1), version=1)
    pairs.upsert(changes(spark, c=1), version=1)
    assert dict(pairs.read().collect()) == {1: "b"}
    assert dict(pairs.read_before(1).collect()) == {1: "a"}


def test_read_ignores_uncommitted_writes(spark, pairs):
    pairs.replace(create_small_df(spark, [(1, "old")], KEY_VALUE_SCHEMA))
    pairs.replace(create_small_df(spark, [(1, "half")], KEY_VALUE_SCHEMA))
    Path(pairs.versions()[-1].path, "_SUCCESS").unlink()
    assert dict(pairs.read().collect()) == {1: "old"}
    pairs.replace(create_small_df(spark, [(1, "new")], KEY_VALUE_SCHEMA))
    assert dict(pairs.read().collect()) == {1: "new"}


def test_appends_are_compacted_in_tiers_and_writer_deletes_only_its_own_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MAX_CHANGE_SETS", 2)
    monkeypatch.setattr(versions, "KEPT_STATES", 2)
    prev_run_table, table = (
        ParquetTable(spark, str(tmp_path), "id bigint") for _ in range(2)
    )
    prev_run_table.append(spark.range(1))
    for version in range(1, 7):
        assert table.append(spark.range(version, version + 1), version).collect() == [
            (version,)
        ]
    assert sorted(row.id for row in table.read().collect()) == list(range(7))
    assert [(v.first, v.number) for v in table.versions()] == [(0, 3), (4, 5), (6, 6)]
    assert sorted(int(path.name[:10]) for path in tmp_path.iterdir()) == [0, 3, 5, 5, 6]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with ScratchSpace(spark, "numbers") as scratch:
        table_dir = Path(
            scratch.table(spark.range(3)).inputFiles()[0].removeprefix("file:")
        ).parent
        assert table_dir.exists()
    assert not table_dir.parent.exists()


def test_csv_round_trip_preserves_dates_precision_infinities_and_special_chars(
    spark, tmp_path
):
    schema = "symbol string, trade_date date, ret double"
    rows = [
        (SPECIAL_CHARS_SYMBOL, date(1, 1, 1), 0.1 + 0.2),
        ("", date(9999, 12, 31), inf),
        ("symbol", date(1582, 10, 10), -inf),
        ("null", None, 5e-324),
        ("#", date(2024, 2, 29), None),
    ]
    table = CsvTable(spark, str(tmp_path), schema)
    table.replace(create_small_df(spark, rows[:1], schema))
    table.replace(create_small_df(spark, rows, schema))
    assert_same_rows(table.read(), create_small_df(spark, rows, schema), tolerance=0)
    with pytest.raises(MissingColumnsError, match=r"lacks the columns \['rsi'\]"):
        CsvTable(spark, str(tmp_path), f"{schema}, rsi double").read()


def test_input_table_missing_required_column_raises(spark, tmp_path):
    bars = pa.table({"bar_id": [1], "symbol": ["A"], "trade_date": [date(2020, 1, 1)]})
    with pytest.raises(MissingColumnsError, match=r"lacks the columns \['close_px'\]"):
        read_closes(spark, write_tables(tmp_path, {"daily_bars": bars}))


def test_flatten_panels_returns_flat_input_unchanged(spark):
    flat_df = create_small_df(spark, [("a", inf)], "symbol string, close_px double")
    assert flatten_panels(flat_df) is flat_df


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)


def test_cluster_without_checkpoint_dir_raises(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(type(session.conf), "get", lambda conf, key, default: default)
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(session)
