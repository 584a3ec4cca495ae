"""Tests for Parquet catalog tables, warehouse copies and the scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from reelstar.operators.pruning import TimeRange
from reelstar.scratch import Scratch, get_shared_root
from reelstar.sources.landing import TableFolder
from reelstar.sources.warehouse import (
    CatalogWarehouse,
    append_missing,
    create_warehouse_copy,
)
from reelstar.tables import DIRECTORS, FACTS, RAW_PERSON
from tests.support import make_arrow_table, at, day, make_dataframe, rows


def facts(spark, *movie_days):
    return make_dataframe(
        spark,
        FACTS,
        [(movie_id, 7, day(day_number)) for movie_id, day_number in movie_days],
    )


def stored(table_store):
    return [
        (movie_id, fact_date.day)
        for movie_id, fact_date in rows(
            table_store.read(FACTS), "id_pelicula", "id_tiempo"
        )
    ]


def test_reregistered_table_preserves_schema_and_rows(spark, open_warehouse):
    warehouse = open_warehouse("it's a folder")
    warehouse.append(FACTS, facts(spark, (1, 1), (1, 1), (2, 2)))
    warehouse.forget(FACTS)
    assert not spark.catalog.tableExists(warehouse.name(FACTS))
    assert warehouse.read(FACTS).dtypes == list(FACTS.types.items())
    assert stored(warehouse) == [(1, 1), (1, 1), (2, 2)]


def test_replaced_partitions_and_later_appends_are_discovered_from_filesystem(
    spark, open_warehouse, tmp_path
):
    warehouse = open_warehouse("with space")
    warehouse.append(FACTS, facts(spark, (1, 1), (1, 2), (1, 3)))
    assert warehouse.replace(FACTS, facts(spark, (2, 2), (2, 4))) == [
        "2024-01-02",
        "2024-01-04",
    ]
    warehouse.append(FACTS, facts(spark, (3, 1), (3, 2), (3, 4), (3, 5)))
    warehouse.replace(FACTS, facts(spark, (4, 4)))
    expected = [(1, 1), (1, 3), (2, 2), (3, 1), (3, 2), (3, 5), (4, 4)]
    assert stored(warehouse) == expected
    assert stored(open_warehouse("with space")) == expected
    assert stored(TableFolder(spark, tmp_path / "with space")) == expected


def test_failed_rewrite_preserves_existing_rows(spark, open_warehouse, tmp_path):
    warehouse = open_warehouse()
    warehouse.append(DIRECTORS, make_dataframe(spark, DIRECTORS, [(1, "A"), (2, "B")]))
    with pytest.raises(PySparkException):
        warehouse.replace(
            DIRECTORS,
            warehouse.read(DIRECTORS).withColumn("nombre", raise_error("disk full")),
        )
    assert rows(open_warehouse().read(DIRECTORS), "nombre") == [("A",), ("B",)]

    warehouse.replace(DIRECTORS, warehouse.read(DIRECTORS).where("id_director = 2"))
    warehouse.append(DIRECTORS, make_dataframe(spark, DIRECTORS, [(3, "C")]))
    for reader in (
        warehouse,
        open_warehouse(),
        TableFolder(spark, tmp_path / "warehouse"),
    ):
        assert rows(reader.read(DIRECTORS), "nombre") == [("B",), ("C",)]


def test_recovers_rewrite_interrupted_before_catalog_update(spark, warehouse, tmp_path):
    warehouse.append(FACTS, facts(spark, (1, 1), (1, 2)))
    revisions = TableFolder(spark, tmp_path / "warehouse").revisions(FACTS)
    revisions.add(
        lambda path: facts(spark, (2, 2)).write.parquet(path, partitionBy="id_tiempo")
    )
    assert stored(CatalogWarehouse(spark, str(warehouse.root), warehouse.schema)) == [
        (1, 1),
        (2, 2),
    ]


def test_writes_to_warehouse_copy_do_not_affect_original(spark, warehouse):
    warehouse.append(FACTS, facts(spark, (1, 1), (1, 2)))
    warehouse.append(DIRECTORS, make_dataframe(spark, DIRECTORS, [(1, "A")]))
    warehouse_copy = create_warehouse_copy(warehouse)
    warehouse_copy.append(FACTS, facts(spark, (2, 1), (2, 2)))
    warehouse_copy.replace(FACTS, facts(spark, (3, 2)))
    warehouse_copy.replace(DIRECTORS, make_dataframe(spark, DIRECTORS, [(2, "B")]))
    assert stored(warehouse_copy) == [(1, 1), (2, 1), (3, 2)]
    assert rows(warehouse_copy.read(DIRECTORS), "nombre") == [("B",)]
    assert stored(warehouse) == [(1, 1), (1, 2)]
    assert rows(warehouse.read(DIRECTORS), "nombre") == [("A",)]


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    other_scratch = Scratch(spark, "neighbour")
    other_scratch.make_folder()
    with Scratch(spark, "work") as scratch:
        assert scratch.stage(spark.range(3), "numbers").count() == 3
        assert (
            Path(get_shared_root(spark).removeprefix("file:")) / scratch.name
        ).is_dir()
    assert other_scratch.exists() and not scratch.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda name, default: default),
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)


@pytest.mark.parametrize("in_catalog", [True, False])
def test_append_ignores_uncommitted_files_from_killed_job(
    spark, warehouse, tmp_path, in_catalog
):
    table_store = (
        warehouse if in_catalog else TableFolder(spark, tmp_path / "warehouse")
    )
    orphaned_task_dir = (
        tmp_path
        / "warehouse/dim_directores.parquet/_temporary/0/task_202401010000_0001_m_000000"
    )
    orphaned_task_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(DIRECTORS.ddl, [(1, "A")]),
        orphaned_task_dir / "part-00000.parquet",
    )
    append_missing(table_store, DIRECTORS, make_dataframe(spark, DIRECTORS, [(1, "A")]))
    assert rows(table_store.read(DIRECTORS), "nombre") == [("A",)]


def test_rejects_schema_registered_to_different_location(spark, warehouse, tmp_path):
    warehouse.create(FACTS)
    with pytest.raises(ValueError, match="does not belong"):
        CatalogWarehouse(spark, str(tmp_path / "elsewhere"), warehouse.schema).forget(
            FACTS
        )


def test_time_range_read_prunes_other_date_partitions(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    run_timestamps = [at(1), at(2), at(2, 20).replace(microsecond=5), at(3)]
    folder.append(
        RAW_PERSON, make_dataframe(spark, RAW_PERSON, list(enumerate(run_timestamps)))
    )
    single_run_df = folder.read(RAW_PERSON, TimeRange.at(run_timestamps[2]))
    assert rows(single_run_df, "response_id", "run_ts") == [(2, run_timestamps[2])]
    assert all("2024-01-02" in path for path in single_run_df.inputFiles())
    assert folder.read(RAW_PERSON, TimeRange.at(at(9))).isEmpty()


def test_only_directories_replaced_by_later_revision_are_superseded(spark, warehouse):
    warehouse.append(FACTS, facts(spark, (1, 1), (1, 2)))
    warehouse.replace(FACTS, facts(spark, (2, 2), (2, 3)))
    warehouse.replace(FACTS, facts(spark, (3, 3)))
    warehouse.replace(FACTS, facts(spark))
    warehouse.replace(DIRECTORS, make_dataframe(spark, DIRECTORS, [(1, "A")]))
    assert TableFolder(spark, warehouse.root).superseded() == [
        f"{warehouse.root}/dim_directores.parquet",
        f"{warehouse.root}/fact_table.parquet/id_tiempo=2024-01-02",
        f"{warehouse.root}/fact_table.revisions/00000001/id_tiempo=2024-01-03",
    ]
