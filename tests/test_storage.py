import tempfile
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, collect_list, lit, raise_error, sort_array

from fillbook.accounts.cash import build_monthly_statements, write_statements
from fillbook.sources.files import Manifest
from fillbook.sources.scratch import materialize, scratch_scope
from fillbook.sources.tables import KeyedTable, Table
from fillbook.sources.warehouse import Warehouse
from tests.builders import make_book, make_df, make_trade
from tests.comparison import collect_sorted_rows

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def with_write_failure(df):
    """Return a DataFrame with the same schema that raises an error when written."""
    return df.filter(raise_error(lit("lost the cluster")).isNull())


def test_warehouse_replaces_multiple_tables_atomically(spark, warehouse):
    warehouse.store("raw", {"a": spark.range(1), "b": spark.range(2)})
    with pytest.raises(Exception, match="lost the cluster"):
        warehouse.store(
            "raw", {"a": spark.range(10), "b": with_write_failure(spark.range(20))}
        )
    assert (warehouse.table("a").count(), warehouse.table("b").count()) == (1, 2)

    snapshot_df = warehouse.table("a")
    warehouse.store("raw", {"a": spark.range(5)})
    assert (snapshot_df.count(), spark.table(f"{warehouse.prefix}raw.a").count()) == (
        1,
        5,
    )
    assert not any(
        file.startswith(tuple(warehouse.unused_folders()))
        for file in warehouse.table("a").inputFiles()
    )


def test_warehouse_can_be_reopened_from_path(spark, tmp_path):
    path = str(tmp_path / "it's a warehouse")
    Warehouse(spark, path, prefix="first_").store(
        "marts", {"numbers": spark.range(3), "more": spark.range(4)}
    )
    reopened = Warehouse(spark, path, prefix="second_")
    assert reopened.table("numbers").count() == 3
    assert not reopened.exists("other")
    with pytest.raises(LookupError):
        reopened.table("other")


def test_warehouses_cannot_share_catalog_prefix(spark, warehouse, tmp_path):
    warehouse.store("marts", {"numbers": spark.range(3)})
    with pytest.raises(ValueError, match="another prefix"):
        Warehouse(spark, str(tmp_path), warehouse.prefix).store(
            "marts", {"numbers": spark.range(9)}
        )
    assert warehouse.table("numbers").count() == 3


def test_scratch_tables_use_checkpoint_dir_without_modifying_spark_context(spark):
    original_checkpoint_dir = spark.sparkContext.getCheckpointDir()
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    expected_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or original_checkpoint_dir
        or tempfile.gettempdir()
    )
    assert expected_dir.removeprefix("file:") in file
    assert spark.sparkContext.getCheckpointDir() == original_checkpoint_dir


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        assert Path(file.removeprefix("file:")).exists()
    assert not Path(file.removeprefix("file:")).exists() and outer_df.count() == 3


def test_table_can_be_overwritten_with_different_schema(spark, warehouse):
    warehouse.store("marts", {"mart": make_df(spark, [(1,)], "a int")})
    warehouse.store("marts", {"mart": make_df(spark, [("x", 2)], "b string, c int")})
    assert spark.newSession().table(
        f"{warehouse.prefix}marts.mart"
    ).first().asDict() == {"b": "x", "c": 2}


def test_partition_overwrite_does_not_rewrite_other_partitions(spark, tmp_path):
    schema = "day date, v int"
    table = Table(spark, str(tmp_path), partition_by="day")
    table.replace(make_df(spark, [(MONDAY, 1), (TUESDAY, 2), (None, 3)], schema))
    monday_files = table.read([MONDAY]).inputFiles()
    table.replace(
        make_df(spark, [(None, 30), (MONDAY, 99)], schema), partitions=[TUESDAY, None]
    )
    assert collect_sorted_rows(table.read()) == [(MONDAY, 1), (None, 30)]
    assert table.read([MONDAY]).inputFiles() == monday_files
    assert table.read([TUESDAY]).isEmpty()


@pytest.mark.parametrize("partition_by", [None, "day"])
def test_append_is_idempotent_by_batch_id_even_after_compaction(
    spark, tmp_path, partition_by
):
    table = Table(spark, str(tmp_path), partition_by)
    table.max_small_writes = 1
    for batch_id in (0, 1, 1, 0, 2, 3, 3, 4):
        table.append(
            make_df(spark, [(MONDAY, batch_id), (None, batch_id)], "day date, v int"),
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [
        (day, batch_id) for day in (MONDAY, None) for batch_id in range(5)
    ]
    assert len(table.unused_folders()) == 4


def test_new_reader_loads_latest_manifest_version(spark, tmp_path):
    writer = Manifest(spark, str(tmp_path))
    for version in range(1, 20):
        writer.write({"number": version})
        assert Manifest(spark, str(tmp_path)).read() == {"number": version}


@pytest.mark.parametrize(
    "base_rows",
    [0, 200_000],
    ids=["folded into the base", "folded into one change set"],
)
def test_upserts_and_deletes_match_reference_dict(spark, tmp_path, base_rows):
    schema = "key string, v int"
    table = KeyedTable(spark, str(tmp_path), key=["key"])
    table.max_small_writes = 2
    padding_df = spark.range(base_rows).select(
        col("id").cast("string").alias("key"), lit(-1).alias("v")
    )
    table.replace(
        make_df(spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], schema).union(
            padding_df
        )
    )
    expected = {"a": [1, 2], "b": [3], None: [4]}
    changes = [
        ({"a": [5]}, ["b"]),
        ({None: [6, 6], "c": [7]}, ["c"]),
        ({"d": [8]}, ["a"]),
        ({"a": [9]}, []),
    ]
    for upserts, deleted_keys in changes:
        pairs = [(key, value) for key, values in upserts.items() for value in values]
        table.upsert(
            make_df(spark, pairs, schema),
            removed=make_df(spark, zip(deleted_keys), "key string"),
        )
        expected = {
            key: values for key, values in expected.items() if key not in deleted_keys
        } | upserts
        stored_df = (
            table.read()
            .filter("v > 0")
            .groupBy("key")
            .agg(sort_array(collect_list("v")))
        )
        assert dict(stored_df.collect()) == expected
    assert table.read().filter("v < 0").count() == base_rows


def test_failed_upsert_preserves_previous_version(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), key=["id"])
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="lost the cluster"):
        table.upsert(with_write_failure(spark.range(10)))
    assert table.read().count() == 3


def test_overwriting_one_statement_month_preserves_other_months(spark, tmp_path):
    def make_statements(price):
        book = make_book(
            spark,
            trades=[
                make_trade(price=price),
                make_trade(price=price, time="2025-04-01 00:00:00"),
            ],
        )
        return build_monthly_statements(book.fills, book.transactions, book.users)

    write_statements(make_statements("10"), str(tmp_path))
    stored_df = write_statements(
        make_statements("20"), str(tmp_path), months=[date(2025, 4, 1)]
    ).read()
    assert collect_sorted_rows(stored_df.select("month_start", "bought_value")) == [
        (date(2025, 3, 1), 10),
        (date(2025, 4, 1), 20),
    ]
    partition_dirs = {Path(file).parent.name for file in stored_df.inputFiles()}
    assert partition_dirs == {"month_start=2025-03-01", "month_start=2025-04-01"}
