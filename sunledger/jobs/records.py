"""Jobs that maintain the fleet's system catalog, contracts and tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sunledger.plans.changes import (
    CONFLICT,
    INSERTED,
    UPDATED,
    compute_catalog_changes,
    compute_ticket_changes,
)
from sunledger.plans.contracts import standard_contracts
from sunledger.policy import DEFAULT_TERMS, StandardTerms
from sunledger.scratch import checkpoint, written
from sunledger.sources.catalog import (
    has_system_id,
    read_catalog_records,
    parse_system_records,
)
from sunledger.sources.warehouse import Warehouse, require_unique_systems


def load_catalog(
    spark: SparkSession, export_path: str, warehouse_folder: str
) -> DataFrame:
    """Overwrite the systems table with a CSV export (a file or directory) and return the stored rows.

    Records without an integer id are written to ``rejected_systems``. Duplicate ids are kept;
    use ``refresh_catalog`` to resolve them.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    warehouse.systems.replace(_read_catalog_export(export_path, warehouse))
    return warehouse.systems.read()


def refresh_catalog(
    spark: SparkSession, export_path: str, warehouse_folder: str
) -> DataFrame:
    """Upsert a newer export into the systems table and return every system with the ``action`` taken.

    Conflicting records are not applied; they are written to ``conflicting_systems``.
    """
    warehouse = Warehouse(spark, warehouse_folder)
    export = _read_catalog_export(export_path, warehouse)
    changes = checkpoint(
        compute_catalog_changes(warehouse.systems.read_for_update(), export)
    )
    conflicts = changes.where(col("action") == CONFLICT)
    warehouse.conflicting_systems.replace(
        export.distinct().join(conflicts, "system_id", "semi")
    )
    warehouse.systems.upsert(
        changes.where(col("action").isin(INSERTED, UPDATED)), ["system_id"]
    )
    return changes


def issue_contracts(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    terms: StandardTerms = DEFAULT_TERMS,
) -> DataFrame:
    """Overwrite the contracts table with one standard contract per system and return the stored rows.

    Fails on duplicate system ids, which would produce duplicate contracts.
    """
    systems = Warehouse(spark, input_folder).systems.read()
    table = Warehouse(spark, output_folder).contracts
    require_unique_systems(systems=systems)
    table.replace(standard_contracts(systems, terms))
    return table.read()


def copy_tickets(spark: SparkSession, input_folder: str, output_folder: str) -> None:
    """Copy tickets into a table that supports upserts: bucketed by ticket id, with a version for each ticket."""
    source = Warehouse(spark, input_folder)
    Warehouse(spark, output_folder).apart_from(source).versioned_incidents.replace(
        source.versioned_incidents.read()
    )


def merge_ticket_updates(
    spark: SparkSession, feed_folder: str, warehouse_folder: str
) -> None:
    """Upsert ``incident_updates`` into the versioned ticket table. The merge is idempotent."""
    tickets = Warehouse(spark, warehouse_folder).versioned_incidents
    updates = Warehouse(spark, feed_folder).incident_updates.read()
    with written(
        compute_ticket_changes(tickets.folder_mates(updates), updates).select("after.*")
    ) as changed_tickets:
        tickets.upsert(changed_tickets, ["ticket_id"])


def _read_catalog_export(export_path: str, warehouse: Warehouse) -> DataFrame:
    records = checkpoint(read_catalog_records(warehouse.spark, export_path))
    warehouse.rejected_systems.replace(records.where(~has_system_id()))
    return parse_system_records(records)
