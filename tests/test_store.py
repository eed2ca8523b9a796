"""Test result persistence, input discovery and shared folder resolution."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from statloom.frames import create_local_df
from statloom.runtime import get_shared_folder
from statloom.sources.schema import SchemaError
from statloom.sources.scratch import TempFolder
from statloom.sources.store import ResultStore
from statloom.sources.tables import Table
from tests.support import physical_plan, collect_rows

ITEMS = Table("items", "id bigint, name string")


def test_write_replaces_result_only_on_success(spark, store):
    initial_df = store.write("t", spark.range(1))
    store.write("t", initial_df.selectExpr("id + 1 AS id"))
    with pytest.raises(Exception, match="broken"):
        store.write("t", initial_df.selectExpr("bigint(raise_error('broken')) AS id"))
    assert collect_rows(ResultStore(spark, store.root).read("t")) == [(1,)]
    assert store.names() == ["t"]
    with pytest.raises(FileNotFoundError, match="other"):
        store.read("other")


def test_retire_deletes_only_versions_from_current_run(spark, store):
    store.write_json("model", "earlier run")
    new_store = ResultStore(spark, store.root)
    for version in range(3):
        new_store.write_json("model", {"é": version})
    new_store.retire("model", keep=1)
    assert sorted(path.name for path in Path(store.root, "model").iterdir()) == [
        "v00000001",
        "v00000004",
    ]
    assert new_store.read_json("model") == {"é": 2}
    assert new_store.superseded() == [f"{store.root}/model/v00000001"]


def test_temp_table_supports_column_pruning_and_is_deleted_on_exit(
    spark, tmp_path, capsys
):
    with TempFolder(spark, str(tmp_path)) as temp_folder:
        stored_df = temp_folder.stash(
            create_local_df(spark, [(1, "x")], "`a.b c` int, other string")
        )
        assert collect_rows(stored_df) == [(1, "x")] and stored_df.columns == [
            "a.b c",
            "other",
        ]
        assert "ReadSchema: struct<c1:string>" in physical_plan(
            stored_df.select("other"), capsys
        )
    assert not list(tmp_path.iterdir())


def test_table_is_discovered_as_csv_or_parquet(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="items"):
        ITEMS.read(spark, str(tmp_path))
    (tmp_path / "items.csv").write_text("extra,name,id\nx,text,1\n")
    assert collect_rows(ITEMS.read(spark, str(tmp_path))) == [(1, "text")]
    create_local_df(spark, [("parquet", 2)], "name string, id int").write.parquet(
        str(tmp_path / "items.parquet")
    )
    assert ITEMS.read(spark, str(tmp_path)).dtypes == [
        ("id", "bigint"),
        ("name", "string"),
    ]
    assert collect_rows(ITEMS.read(spark, str(tmp_path / "items.csv"))) == [(1, "text")]


@pytest.mark.parametrize(
    ("columns", "message"),
    [("id bigint", "items: name"), ("id double, name string", "not bigint")],
)
def test_read_rejects_schema_mismatch(spark, tmp_path, columns, message):
    create_local_df(spark, [], columns).write.parquet(str(tmp_path / "items.parquet"))
    with pytest.raises(SchemaError, match=message):
        ITEMS.read(spark, str(tmp_path))


def fake_cluster_session(settings: dict):
    dirs = [None]
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_never_falls_back_to_local_folder():
    assert (
        get_shared_folder(
            fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_cluster_session({}))
