"""Integration tests against catalog schemas, an embedded database and the CLI."""

import json
from uuid import uuid4

import pytest

from kinfold import InvalidCall, SchemaSource, open_source
from kinfold.cli import main
from kinfold.jobs import schemas
from tests.support import collect_multiset, sizes

ARCHIVED_COUNTS = {"customers": 1, "orders": 2, "details": 3}
REMAINING_COUNTS = {"customers": 3, "orders": 3, "details": 2}


@pytest.fixture
def schema(spark, chain):
    name = f"shop_{uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {name}")
    chain["customers"].write.saveAsTable(f"{name}.customers")
    chain["orders"].write.format("orc").saveAsTable(f"{name}.orders")
    chain["details"].write.partitionBy("product").saveAsTable(f"{name}.details")
    return name


def test_rejects_unknown_schema(spark):
    with pytest.raises(InvalidCall):
        open_source(spark, "nowhere")


def test_archive_between_schemas_preserves_names_and_partitioning(
    spark, chain, catalogue, schema, tmp_path
):
    def archive_order(run_id, order_id):
        args = "archive", "ORDERS", "orderid", order_id, f"{schema}_cold"
        source = SchemaSource(spark, schema)
        schemas.archive_between_schemas(
            source, catalogue, *args, run_id=run_id, root=str(tmp_path)
        )

    archive_order(1, 10)
    # Simulate a crash between the two renames of the run's last table.
    spark.sql(f"ALTER TABLE {schema}.orders RENAME TO {schema}.orders_after_run_1")
    archive_order(1, 10)
    archive_order(2, 12)

    live = open_source(spark, schema)
    cold = open_source(spark, f"{schema}_cold")
    assert collect_multiset(cold["details"]) == {(10, "a", 1): 2, (12, "c", 2): 1}
    for table in cold:
        assert collect_multiset(live[table]) + collect_multiset(
            cold[table].drop("run_id")
        ) == collect_multiset(chain[table])
    assert live.layout("details").partition_by == ("product",)
    assert collect_multiset(live["details_before_run_1"]) == collect_multiset(
        chain["details"]
    )
    assert "customers_before_run_1" not in live


def test_rejects_archive_table_not_partitioned_by_run(
    spark, catalogue, schema, tmp_path
):
    args = "archive", "orders", "orderid", 10, schema
    with pytest.raises(InvalidCall):
        schemas.archive_between_schemas(
            SchemaSource(spark, schema), catalogue, *args, run_id=1, root=str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_cli_dry_run_archive_and_restore(spark, chain_dir, tmp_path, capsys):
    def run_cli(command, metric):
        assert (
            main(
                ["--source", chain_dir, "--warehouse", str(tmp_path), *command.split()],
                spark,
            )
            == 0
        )
        records = map(json.loads, capsys.readouterr().out.splitlines())
        return {record["table_name"]: record[metric] for record in records}

    seed = "customers customernumber 181"
    assert run_cli(f"dry-run {seed}", "n_selected") == ARCHIVED_COUNTS
    assert (
        run_cli(f"archive {seed} --run-id 1 --archive vault", "n_archived")
        == ARCHIVED_COUNTS
    )
    assert run_cli(f"dry-run {seed}", "n_total") == REMAINING_COUNTS
    assert (
        run_cli("restore --run-id 1 --archive vault", "n_restored") == ARCHIVED_COUNTS
    )
    invalid_args = ["dry-run", "customers", "customernumber", "x"]
    assert (
        main(
            ["--source", chain_dir, "--warehouse", str(tmp_path), *invalid_args], spark
        )
        == 2
    )
