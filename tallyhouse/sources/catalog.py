"""Publish silver and gold tables as views that any session sharing the Spark catalog can query.

Each view reads the files of its table's latest commit. Replacing a view is atomic, so an interruption leaves it
pointing at either the previous commit or the new one. View lifetime depends on the catalog: views persist with a
metastore, and otherwise last only as long as the application.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql.types import StructField

from tallyhouse.entities import ENTITIES
from tallyhouse.functions.sql import literal, quoted
from tallyhouse.operators.star import MODELS
from tallyhouse.session import map_concurrently
from tallyhouse.sources.tables import MetadataRecord, StoredTable
from tallyhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Schemas:
    """The catalog schema name for each layer."""

    silver: str = "silver"
    gold: str = "gold"


# Maps each warehouse table name to its layer and view name in the catalog.
PUBLISHED_TABLES = {
    **{f"silver_{entity.name}": ("silver", entity.name) for entity in ENTITIES},
    "customers_snapshot": ("silver", "customers_snapshot"),
    **{name: ("gold", name) for name in MODELS},
}


def catalog_name(schemas: Schemas, table: str) -> str:
    layer, name = PUBLISHED_TABLES[table]
    return f"{quoted(getattr(schemas, layer))}.{name}"


def publish_to(warehouse: Warehouse, schemas: Schemas) -> None:
    """Publish the existing tables and enable publishing for all later transforms and rebuilds."""
    _catalog_config_record(warehouse).write(**asdict(schemas))
    republish(warehouse, PUBLISHED_TABLES)


def get_published_schemas(warehouse: Warehouse) -> Schemas | None:
    config = _catalog_config_record(warehouse).notes()
    return Schemas(**config) if config else None


def republish(warehouse: Warehouse, tables: Collection[str]) -> None:
    """Point the given tables' views at their latest commits. Do nothing if publishing is not enabled."""
    if not (schemas := get_published_schemas(warehouse)):
        return
    for schema in asdict(schemas).values():
        schema_uri = (warehouse.folder / "catalog" / schema).absolute_uri()
        warehouse.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION {literal(schema_uri)}"
        )

    def replace_view(name: str) -> None:
        table = warehouse.stored(name)
        if table.version():
            columns = [
                field for field in table.read([]).schema if field.name != "ingested_at"
            ]
            warehouse.spark.sql(
                f"CREATE OR REPLACE VIEW {catalog_name(schemas, name)} AS {_build_select_sql(table, columns)}"
            )

    map_concurrently(warehouse.spark, tables, replace_view)


def _build_select_sql(table: StoredTable, columns: Sequence[StructField]) -> str:
    if not (parts := table.parts()):
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
            for field in columns
        )
        return f"SELECT {', '.join(null_exprs)} WHERE false"
    escaped_uri = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", table.folder.absolute_uri())
    path_glob = f"{escaped_uri}/{{{','.join(parts)}}}"
    return f"SELECT {', '.join(field.name for field in columns)} FROM parquet.{quoted(path_glob)}"


def _catalog_config_record(warehouse: Warehouse) -> MetadataRecord:
    return MetadataRecord(warehouse.folder / "meta" / "catalog")
