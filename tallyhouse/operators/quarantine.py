"""Operations on quarantine entries, which reference rejected bronze rows and record their errors and status."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.entities import Entity
from tallyhouse.frames import alias_exprs, union_all
from tallyhouse.functions.ranges import id_range, build_span_filter
from tallyhouse.functions.sql import is_in, literal
from tallyhouse.functions.times import DAY, HOUR, elapsed
from tallyhouse.operators.extraction import Logs
from tallyhouse.operators.silver import (
    VERSION_RANK,
    filter_entries_for_entity,
    is_readable,
    parse_bronze_rows,
    usable_rows,
)
from tallyhouse.operators.skew import join_parent
from tallyhouse.operators.validation import flag_valid_rows, with_errors
from tallyhouse.schemas import RESOLVED_STATUSES
from tallyhouse.scratch import stage
from tallyhouse.session import map_concurrently


def apply_resolutions(
    quarantine: DataFrame, resolutions: DataFrame, resolved_at: datetime
) -> DataFrame:
    """Close the entries listed in the ``(quarantine_id, status)`` resolutions and add a ``changed`` flag.

    Unknown ids are ignored. The job fails if a status is not a resolved status, or if an entry is given
    conflicting statuses.
    """
    error_prefix = literal(
        f"an entry can only be resolved as one of {', '.join(RESOLVED_STATUSES)}; got "
    )
    validated_status = f"IF({is_in('status', RESOLVED_STATUSES)}, status, raise_error({error_prefix} || coalesce(status, 'null')))"
    conflict_error = (
        "raise_error('conflicting resolutions for entry ' || quarantine_id)"
    )
    new_statuses = (
        resolutions.selectExpr("quarantine_id", f"{validated_status} AS status")
        .groupBy("quarantine_id")
        .agg(
            *alias_exprs(
                _new_status=f"IF(min(status) = max(status), min(status), {conflict_error})"
            )
        )
    )
    updates = {
        "status": F.expr("coalesce(_new_status, status)"),
        "resolved_at": F.expr(
            f"IF(_new_status IS NULL, resolved_at, {literal(resolved_at)})"
        ),
        "changed": F.expr("_new_status IS NOT NULL"),
    }
    # Staging forces validation of every resolution, including those the join would never evaluate.
    return (
        quarantine.join(stage(new_statuses).rows, "quarantine_id", "left")
        .withColumns(updates)
        .drop("_new_status")
    )


def find_superseded_entries(quarantine: DataFrame, logs: Logs) -> DataFrame:
    """Return ``superseded`` resolutions for open entries whose entity has a usable version ingested later."""

    def find_for_entity(entity: Entity, bronze: DataFrame) -> DataFrame:
        usable = usable_rows(bronze, quarantine, entity, columns=())
        latest_ids = usable.groupBy(entity.key).agg(
            *alias_exprs(_newest="max(bronze_ingestion_id)")
        )
        is_canonical_integer = (
            "CAST(try_cast(resource_pk AS BIGINT) AS STRING) = resource_pk"
        )
        entries = (
            filter_entries_for_entity(quarantine, entity)
            .filter(f"status = 'open' AND {is_canonical_integer}")
            .selectExpr(
                "quarantine_id",
                "ingestion_id",
                f"try_cast(resource_pk AS BIGINT) AS {entity.key}",
            )
        )
        return (
            join_parent(entries, latest_ids, entity.key, "inner")
            .filter("_newest > ingestion_id")
            .selectExpr("quarantine_id", "'superseded' AS status")
        )

    return union_all(find_for_entity(entity, bronze) for entity, bronze in logs.items())


def recheck_open_entries(quarantine: DataFrame, logs: Logs) -> DataFrame:
    """Return ``(quarantine_id, error_count)`` under the current contracts for each open entry with a bronze row."""

    def recheck_entity(entity: Entity, bronze: DataFrame) -> DataFrame:
        entries = (
            filter_entries_for_entity(quarantine, entity)
            .filter("status = 'open'")
            .selectExpr("quarantine_id", "ingestion_id")
        )
        revalidated = with_errors(
            join_entries_to_bronze(bronze, entries), entity.contract
        )
        return revalidated.selectExpr("quarantine_id", "size(errors) AS error_count")

    return union_all(
        map_concurrently(
            quarantine.sparkSession, logs.items(), lambda item: recheck_entity(*item)
        )
    )


def join_entries_to_bronze(bronze: DataFrame, entries: DataFrame) -> DataFrame:
    """Join entries to their bronze rows, scanning only the ingestion id ranges that contain entries."""
    entries = stage(entries).rows
    per_range = entries.groupBy(*alias_exprs(id_range=id_range("ingestion_id")))
    spans = (
        per_range.agg(*alias_exprs(first="min(ingestion_id)", last="max(ingestion_id)"))
        .drop("id_range")
        .collect()
    )
    return bronze.filter(build_span_filter("ingestion_id", spans)).join(
        entries, "ingestion_id"
    )


def classify_revalidated_rows(
    revalidated: DataFrame, current: DataFrame, entity: Entity
) -> DataFrame:
    """Return the ``ingestion_id``, ``payload``, ``entity_id`` and ``outcome`` of each revalidated bronze row.

    The outcome is the first match among ``invalid``, ``outdated`` (older than the ``current`` row for its id or another
    valid revalidated row), ``inserted`` and ``updated``. At most one row per id is therefore eligible for release.
    """
    flagged = stage(
        flag_valid_rows(revalidated, entity.contract).selectExpr(
            "ingestion_id AS bronze_ingestion_id",
            "payload",
            "id AS entity_id",
            "updated_at",
            "is_valid",
        )
    ).rows
    latest_versions = (
        flagged.filter("is_valid")
        .groupBy("entity_id")
        .agg(*alias_exprs(_best=f"max({VERSION_RANK})"))
    )
    current_versions = current.selectExpr(
        f"{entity.key} AS entity_id", f"{VERSION_RANK} AS _current"
    )
    version_ranks = latest_versions.join(
        current_versions.join(flagged, "entity_id", "left_semi"), "entity_id", "left"
    )
    return join_parent(flagged, version_ranks, "entity_id").selectExpr(
        "bronze_ingestion_id AS ingestion_id",
        "payload",
        "entity_id",
        f"""CASE WHEN NOT is_valid THEN 'invalid'
                 WHEN {VERSION_RANK} < greatest(_best, _current) THEN 'outdated'
                 WHEN _current IS NULL THEN 'inserted'
                 ELSE 'updated' END AS outcome""",
    )


def error_profile(quarantine: DataFrame) -> DataFrame:
    """Count entries and entities per bronze table, field and error type, with first and last seen timestamps."""
    error_key = "struct(coalesce(get(error.loc, 0), '') AS field, coalesce(error.type, '') AS error_type)"
    return (
        quarantine.selectExpr(
            "*", f"inline(array_distinct(transform(errors, error -> {error_key})))"
        )
        .groupBy("bronze_table", "field", "error_type")
        .agg(
            *alias_exprs(
                entries="count(*)",
                open_entries="count_if(status = 'open')",
                entities="count(DISTINCT resource_pk)",
                first_seen="min(quarantined_at)",
                last_seen="max(quarantined_at)",
            )
        )
    )


def find_blocked_entities(quarantine: DataFrame, logs: Logs) -> DataFrame:
    """Return the entities that are ``absent`` or ``stale`` in silver because a newer row is quarantined."""
    versions = union_all(
        parse_bronze_rows(bronze, entity, columns=())
        .filter(is_readable(entity))
        .selectExpr(
            f"{literal(entity.name)} AS bronze_table",
            "bronze_ingestion_id AS ingestion_id",
            f"{entity.key} AS entity_id",
            f"{VERSION_RANK} AS version",
        )
        for entity, bronze in logs.items()
    )
    entries = quarantine.groupBy("bronze_table", "ingestion_id").agg(
        *alias_exprs(is_open="bool_or(status = 'open')", since="min(quarantined_at)")
    )
    versions = stage(
        versions.join(entries, ["bronze_table", "ingestion_id"], "left")
    ).rows
    entity_key = ["bronze_table", "entity_id"]
    current_versions = (
        versions.filter("is_open IS NULL")
        .groupBy(*entity_key)
        .agg(*alias_exprs(current="max(version)"))
    )
    return (
        join_parent(
            versions.filter("is_open IS NOT NULL"), current_versions, entity_key
        )
        .filter("current IS NULL OR version > current")
        .groupBy(*entity_key)
        .agg(
            *alias_exprs(
                state="IF(count(current) = 0, 'absent', 'stale')",
                blocked_rows="count(*)",
                open_rows="count_if(is_open)",
                blocked_since="min(since)",
                silver_updated_at="max(current.updated_at)",
            )
        )
    )


def daily_backlog(quarantine: DataFrame, end_date: date) -> DataFrame:
    """Compute each log's end-of-day backlog size and age, using only ``quarantined_at`` and ``resolved_at``.

    Entries are pre-aggregated by day, so the windows hold one row per calendar day. The oldest open entry on a day
    is the oldest of those that close later: if that entry had not opened yet, the backlog would be empty.
    """
    exclusive_end = literal(end_date + DAY)
    close_date = f"IF(resolved_at IS NULL, {exclusive_end}, least(to_date(greatest(resolved_at, quarantined_at)), {exclusive_end}))"
    events = quarantine.filter(f"to_date(quarantined_at) < {exclusive_end}").selectExpr(
        "bronze_table",
        "quarantined_at",
        f"stack(2, to_date(quarantined_at), true, {close_date}, false) AS (day, opens)",
    )
    daily_counts = events.groupBy("bronze_table", "day").agg(
        *alias_exprs(
            opened="count_if(opens)",
            closed="count_if(NOT opens)",
            oldest="min(IF(opens, NULL, quarantined_at))",
        )
    )
    ascending_window = "PARTITION BY bronze_table ORDER BY day"
    later_days_window = "PARTITION BY bronze_table ORDER BY day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    backlog = daily_counts.selectExpr(
        "*",
        f"sum(opened - closed) OVER ({ascending_window}) AS open_at_end",
        f"lead(day, 1, {exclusive_end}) OVER ({ascending_window}) AS next_day",
        f"min(oldest) OVER ({later_days_window}) AS oldest_open",
    ).filter(f"day < {exclusive_end}")
    age_hours = elapsed(
        "oldest_open", "CAST(date_add(report_date, 1) AS TIMESTAMP)", HOUR
    )
    return backlog.selectExpr(
        "*", "explode(sequence(day, date_sub(next_day, 1))) AS report_date"
    ).selectExpr(
        "bronze_table",
        "report_date",
        "IF(report_date = day, opened, 0) AS opened",
        "IF(report_date = day, closed, 0) AS closed",
        "open_at_end",
        f"IF(open_at_end > 0, {age_hours}, 0) AS oldest_age_hours",
    )
