"""Compute the silver layer: the latest typed state of each entity.

A bronze row is *usable* if its id and ``updated_at`` can be parsed and it has no quarantine entry of any
status. An id's *current* row is its usable row with the latest ``updated_at``, with ties broken by highest ingestion id.
An older version thus stays current if a newer one is quarantined, and late-arriving older versions never replace newer ones.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from tallyhouse.entities import Entity, Field
from tallyhouse.frames import alias_exprs
from tallyhouse.functions.sql import literal
from tallyhouse.operators.parsing import parse_fields
from tallyhouse.operators.skew import join_parent
from tallyhouse.schemas import BRONZE
from tallyhouse.scratch import stage

VERSION_RANK = "struct(updated_at, bronze_ingestion_id)"
IS_UPSERT = "outcome IN ('insert', 'update')"


def parse_bronze_rows(
    bronze: DataFrame, entity: Entity, columns: Collection[str] | None = None
) -> DataFrame:
    """Parse every bronze row into its silver columns, keeping ``ingested_at``.

    If ``columns`` is given, only those columns, the key and ``updated_at`` are parsed. For rows already processed by
    :func:`~tallyhouse.operators.validation.flag_valid_rows`, at most the invalid ones are re-parsed.
    """
    required_columns = None if columns is None else {*columns, entity.key, "updated_at"}
    fields = [
        field
        for field in entity.fields
        if required_columns is None or field.column in required_columns
    ]
    if not {"is_valid", *(field.name for field in fields)} <= set(bronze.columns):
        return _with_silver_names(parse_fields(bronze, fields), fields)
    if all(field.kind.text_decides and not field.nullable for field in entity.fields):
        return _with_silver_names(bronze, fields)
    # Other fields are validated as variants, which re-serialize an object in a text field instead of keeping its raw JSON.
    invalid = parse_fields(bronze.filter("NOT is_valid").select(*BRONZE.names), fields)
    return _with_silver_names(bronze.filter("is_valid"), fields).unionByName(
        _with_silver_names(invalid, fields)
    )


def select_valid_rows(flagged: DataFrame, entity: Entity) -> DataFrame:
    """Return rows that passed :func:`~tallyhouse.operators.validation.flag_valid_rows`, in the :func:`parse_bronze_rows` schema."""
    return _with_silver_names(flagged.filter("is_valid"), entity.fields)


def is_readable(entity: Entity) -> str:
    """Return a SQL predicate checking that a parsed row has the key and ``updated_at`` needed to order its versions."""
    return f"({entity.key} IS NOT NULL AND updated_at IS NOT NULL)"


def filter_entries_for_entity(quarantine: DataFrame, entity: Entity) -> DataFrame:
    """Return the quarantine entries that reference the entity's bronze log."""
    return quarantine.filter(f"bronze_table = {literal(entity.name)}")


def usable_rows(
    bronze: DataFrame,
    quarantine: DataFrame,
    entity: Entity,
    columns: Collection[str] | None = None,
) -> DataFrame:
    # Spark would push an anti join below the parsing step and shuffle full payloads once the quarantine is too
    # large to broadcast. An outer join is not pushed down, so it runs on the narrow parsed rows.
    readable = parse_bronze_rows(bronze, entity, columns).filter(is_readable(entity))
    flagged = readable.join(
        _quarantine_flags(quarantine, entity), "bronze_ingestion_id", "left"
    )
    return flagged.filter("quarantined IS NULL").drop("quarantined")


def latest_per_key(df: DataFrame, *keys: str, **aggregates: str) -> DataFrame:
    """Return the latest row for each key, plus any SQL ``aggregates`` computed over all of the key's rows.

    Partial aggregation reduces each task's rows before the shuffle, so hot keys do not cause skew.
    """
    non_key_columns = ", ".join(column for column in df.columns if column not in keys)
    latest = df.groupBy(*keys).agg(
        *alias_exprs(
            _latest=f"max_by(struct({non_key_columns}), {VERSION_RANK})", **aggregates
        )
    )
    return latest.selectExpr(
        *(name if name in keys else f"_latest.{name}" for name in df.columns),
        *aggregates,
    )


def compute_current_rows(
    bronze: DataFrame,
    quarantine: DataFrame,
    entity: Entity,
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Compute an entity's silver table from its full bronze log."""
    return latest_per_key(
        usable_rows(bronze, quarantine, entity, columns).drop("ingested_at"), entity.key
    )


def deduplicate_batch(incoming: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch of usable rows to the latest per key, adding each key's input row count as ``offered``."""
    return latest_per_key(incoming, key, offered="count(*)")


def classify_upserts(
    incoming: DataFrame, target: DataFrame | None, key: str, watch: Sequence[str] = ()
) -> DataFrame:
    """Compare :func:`deduplicate_batch` output with ``target`` and add ``outcome``: ``insert``, ``update`` or ``stale``.

    Only the key, version and ``watch`` columns are read from the target. The ``watch`` columns are added as
    ``previous_<column>``.
    """
    if target is None:
        null_columns = (
            f"IF(false, {column}, NULL) AS previous_{column}" for column in watch
        )
        return incoming.selectExpr("*", *null_columns, "'insert' AS outcome")
    target_versions = target.selectExpr(
        key,
        f"{VERSION_RANK} AS _stored",
        *(f"{name} AS previous_{name}" for name in watch),
    )
    return incoming.join(target_versions, key, "left").selectExpr(
        "* EXCEPT (_stored)",
        f"CASE WHEN _stored IS NULL THEN 'insert' WHEN {VERSION_RANK} > _stored THEN 'update' ELSE 'stale' END"
        " AS outcome",
    )


def compute_change_set(
    new_bronze: DataFrame, quarantine: DataFrame, target: DataFrame, entity: Entity
) -> DataFrame:
    """Parse each new bronze row and add the ``outcome`` that merging it into ``target`` would have.

    The outcome is the first match among ``quarantined``, ``unreadable``, ``superseded`` (by another new row),
    ``insert``, ``update`` and ``stale``. Inserts and updates have unique keys, so they can be passed to
    ``DataFrame.mergeInto`` if the target supports row-level writes.
    """
    key = entity.key
    flags = _quarantine_flags(quarantine, entity).distinct()
    incoming = stage(
        parse_bronze_rows(new_bronze, entity, target.columns).join(
            flags, "bronze_ingestion_id", "left"
        )
    ).rows
    usable_by_key = incoming.filter(
        f"quarantined IS NULL AND {is_readable(entity)}"
    ).groupBy(key)
    version_ranks = usable_by_key.agg(*alias_exprs(_best=f"max({VERSION_RANK})")).join(
        target.selectExpr(key, f"{VERSION_RANK} AS _target"), key, "full"
    )
    return join_parent(incoming, version_ranks, key).selectExpr(
        *target.columns,
        f"""CASE WHEN quarantined THEN 'quarantined'
                 WHEN NOT {is_readable(entity)} THEN 'unreadable'
                 WHEN {VERSION_RANK} < _best THEN 'superseded'
                 WHEN _target IS NULL THEN 'insert'
                 WHEN {VERSION_RANK} > _target THEN 'update'
                 ELSE 'stale' END AS outcome""",
        "_target.bronze_ingestion_id AS target_ingestion_id",
    )


def _quarantine_flags(quarantine: DataFrame, entity: Entity) -> DataFrame:
    return filter_entries_for_entity(quarantine, entity).selectExpr(
        "ingestion_id AS bronze_ingestion_id", "true AS quarantined"
    )


def _with_silver_names(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    renamed = (f"{field.name} AS {field.column}" for field in fields)
    return df.selectExpr("ingestion_id AS bronze_ingestion_id", *renamed, "ingested_at")
