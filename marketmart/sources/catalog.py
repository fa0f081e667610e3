"""The star schema by name: catalog views of what the warehouse load has stored.

A view reads exactly the recorded loads of a table's current version, so publish the
views after every load.  The facts carry ``company_key`` and ``news_key``, the keys of the
company version and the article they belong to.
"""

from __future__ import annotations

from marketmart.plans.warehouse import WAREHOUSE_TABLES, WarehouseStore


def publish_star_schema(store: WarehouseStore, database: str) -> list[str]:
    """Point a view for each loaded warehouse table at its current rows; returns their names."""
    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    loaded = [table for table in WAREHOUSE_TABLES if store.current_version(table) is not None]
    for table in loaded:
        columns = ", ".join(store.read(table, keys=True).columns)
        path = store.path(table, store.current_version(table))
        store.spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{table} AS SELECT {columns} FROM parquet.`{path}` WHERE {store.in_force(table)}"
        )
    return loaded
