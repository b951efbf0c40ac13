"""Storage layout and table accessors for a warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.entities import CUSTOMERS, ENTITIES, SOURCE_SYSTEM, Entity
from tallyhouse.files import Location
from tallyhouse.frames import union_all
from tallyhouse.operators.extraction import Logs, filter_by_ingestion_id
from tallyhouse.operators.silver import latest_per_key, usable_rows
from tallyhouse.operators.validation import flag_valid_rows
from tallyhouse.schemas import BRONZE, CHECK_RESULTS, TEST_RESULTS, VALIDATION
from tallyhouse.scratch import stage_partitioned
from tallyhouse.session import configure
from tallyhouse.sources.bronze import BronzeLog
from tallyhouse.sources.checkpoints import CheckpointStore
from tallyhouse.sources.ledger import RunLedger
from tallyhouse.sources.quarantine import Quarantine
from tallyhouse.sources.silver import HistoryTable, SilverTable
from tallyhouse.sources.tables import MetadataRecord, StoredTable, Table

ReadLimits = Mapping[str, int]
"""Maximum ingestion id a run may read from each bronze log, keyed by entity name."""


class Warehouse:
    """Tables under a root folder that must be accessible to all executors. Instantiation configures the session."""

    def __init__(
        self, spark: SparkSession, folder: str, source_system: str = SOURCE_SYSTEM
    ) -> None:
        self.spark = configure(spark)
        self.folder = Location(spark, str(folder))
        self.source_system = source_system
        meta = self.folder / "meta"
        self.quarantine = Quarantine(meta / "quarantine", source_system)
        self.checkpoints = CheckpointStore(meta / "checkpoints", source_system)
        self.ledger = RunLedger(meta / "run_ledger", source_system)
        self.test_results = Table(meta / "test_results", TEST_RESULTS)
        self.tested = MetadataRecord(meta / "tested")
        self.check_results = Table(meta / "check_results", CHECK_RESULTS)
        self.history = HistoryTable(
            self.folder / "silver" / "customers_snapshot", CUSTOMERS
        )
        self._parsed: dict[tuple[Entity, str | None], DataFrame] = {}

    def reopened(self) -> Warehouse:
        """Return a new instance without the :meth:`parse_once` cache, for DataFrames that outlive a scratch scope."""
        return Warehouse(self.spark, self.folder.uri, self.source_system)

    def bronze(self, entity: Entity) -> BronzeLog:
        return BronzeLog(self.folder / "bronze" / entity.name)

    def logs(self) -> Logs:
        return {entity: self.bronze(entity).read() for entity in ENTITIES}

    def parse_once(self, entity: Entity) -> None:
        """Cache a parsed bronze log in a scratch table so that later steps do not each parse it in full.

        This instance uses the cache until the log grows, so it must not outlive the enclosing scratch scope. The
        cache does not reflect the quarantine and applies only to this entity's contract. It is partitioned by
        ``is_valid``, so steps that reprocess invalid rows do not scan the valid ones.
        """
        log = self.bronze(entity)
        version = log.table.version()
        flagged_df = flag_valid_rows(log.read(), entity.contract)
        pruned_df = flagged_df.selectExpr(
            "* EXCEPT (payload)", "IF(is_valid, NULL, payload) AS payload"
        )
        self._parsed[entity, version] = stage_partitioned(pruned_df, "is_valid")

    def rows_to_type(
        self, entity: Entity, after: int | None = None, up_to: int | None = None
    ) -> DataFrame:
        """Read an id range for :func:`~tallyhouse.operators.silver.parse_bronze_rows`, already parsed if cached."""
        parsed_df = self._parsed_log(entity)
        return (
            self.bronze(entity).read(after, up_to)
            if parsed_df is None
            else filter_by_ingestion_id(parsed_df, after, up_to)
        )

    def rows_to_validate(
        self, entity: Entity, after: int | None = None, up_to: int | None = None
    ) -> DataFrame:
        """Read an id range of a bronze log, excluding rows that :meth:`parse_once` has already flagged as valid."""
        if (parsed_df := self._parsed_log(entity)) is None:
            return self.bronze(entity).read(after, up_to)
        return (
            filter_by_ingestion_id(parsed_df, after, up_to)
            .filter("NOT is_valid")
            .select(*BRONZE.names)
        )

    def silver(self, entity: Entity) -> SilverTable:
        return SilverTable(self.folder / "silver" / entity.name, entity)

    def gold(self, name: str) -> Table:
        return Table(self.folder / "gold" / name)

    def stored(self, name: str) -> StoredTable:
        """Return the underlying storage for a silver or gold table."""
        silver_tables = {
            f"silver_{entity.name}": self.silver(entity) for entity in ENTITIES
        }
        return {**silver_tables, "customers_snapshot": self.history}.get(
            name
        ) or self.gold(name)

    def validated(self) -> ReadLimits:
        """Return the validation checkpoint position for each entity."""
        return {
            entity.name: self.checkpoints.get(VALIDATION, entity.name).position or 0
            for entity in ENTITIES
        }

    def ready(self) -> ReadLimits:
        """Return the validation cursor as of the latest health checks, only for sources that passed them."""
        signals = {entity.name: self._signal(entity).notes() for entity in ENTITIES}
        return {
            name: signal["cursor"]
            for name, signal in signals.items()
            if signal.get("ready")
        }

    def signal(self, entity: Entity, ready: bool, cursor: int) -> None:
        """Record for downstream transforms whether a source was healthy when validated up to ``cursor``."""
        self._signal(entity).write(ready=ready, cursor=cursor)

    def landed(self) -> ReadLimits:
        """Return the latest ingestion id in each bronze log, whether or not it has been validated."""
        return {
            entity.name: self.bronze(entity).last_landing().last_id
            for entity in ENTITIES
        }

    def usable_rows(
        self, entity: Entity, after: int | None, up_to: int
    ) -> DataFrame | None:
        """Return the usable rows in an ingestion id range, or None if metadata alone shows that it is empty."""
        log = self.bronze(entity)
        if after is not None and after >= min(up_to, log.last_landing().last_id):
            return None
        return usable_rows(
            self.rows_to_type(entity, after, up_to),
            self.quarantine.read_log(entity, after),
            entity,
        )

    def customers_view(self, horizon: ReadLimits | None = None) -> DataFrame:
        """Return the latest record for each customer, computed on read against the current quarantine.

        This scans the full bronze log unless the table has been materialized. If it has, only newly ingested rows
        and customers whose stored row has since been quarantined are processed.
        """
        table, key = self.silver(CUSTOMERS), CUSTOMERS.key
        stored_df, max_stored_id = table.read(), table.state().max_ingestion_id
        candidate_dfs = [
            self.usable_rows(
                CUSTOMERS, max_stored_id, (horizon or self.validated())[CUSTOMERS.name]
            )
        ]
        if (quarantined_ids_df := self.withdrawn_customers()) is not None:
            stored_df = stored_df.join(quarantined_ids_df, key, "left_anti")
            candidate_dfs.append(
                self.usable_rows(CUSTOMERS, None, max_stored_id).join(
                    quarantined_ids_df, key, "left_semi"
                )
            )
        dfs = [
            df.select(*table.schema.names)
            for df in (stored_df, *candidate_dfs)
            if df is not None
        ]
        return latest_per_key(union_all(dfs), key) if len(dfs) > 1 else dfs[0]

    def withdrawn_customers(self) -> DataFrame | None:
        """Return the ids of customers whose stored row was quarantined after its merge, or None if there are none."""
        table = self.silver(CUSTOMERS)
        if (max_stored_id := table.state().max_ingestion_id) is None:
            return None
        late_entries_df = self.quarantine.entered_late(
            CUSTOMERS, table.notes().get("last_entry_id", 0), max_stored_id
        )
        if late_entries_df is None:
            return None
        ingestion_ids_df = late_entries_df.selectExpr(
            "ingestion_id AS bronze_ingestion_id"
        )
        quarantined_ids_df = (
            table.read()
            .join(ingestion_ids_df, "bronze_ingestion_id", "left_semi")
            .select(CUSTOMERS.key)
        )
        return None if quarantined_ids_df.isEmpty() else quarantined_ids_df

    def table(self, name: str) -> DataFrame:
        """Read a table by name, such as ``bronze_orders``, ``silver_orders``, ``fct_orders`` or ``quarantine``."""
        readers = {
            **{
                f"bronze_{entity.name}": self.bronze(entity).read for entity in ENTITIES
            },
            **{
                f"silver_{entity.name}": self.silver(entity).read for entity in ENTITIES
            },
            "silver_customers": self.customers_view,
            "customers_snapshot": self.history.read,
            "quarantine": self.quarantine.read,
            "checkpoints": self.checkpoints.read,
            "run_ledger": self.ledger.read,
            "test_results": self.test_results.read,
            "check_results": self.check_results.read,
        }
        return readers.get(name, self.gold(name).read)()

    def superseded_paths(self) -> list[str]:
        """List the paths a retention job may delete. The library itself never deletes output from earlier runs."""
        streams = (f"streams/{name}" for name in (self.folder / "streams").names())
        layers = (
            "bronze",
            "silver",
            "gold",
            "meta",
            "meta/checkpoints",
            "meta/run_ledger",
            "meta/signals",
            *streams,
        )
        parents = [self.folder / layer for layer in layers]
        return [
            path
            for parent in parents
            for name in parent.names()
            for path in Table(parent / name).superseded()
        ]

    def _parsed_log(self, entity: Entity) -> DataFrame | None:
        return (
            self._parsed.get((entity, self.bronze(entity).table.version()))
            if self._parsed
            else None
        )

    def _signal(self, entity: Entity) -> MetadataRecord:
        return MetadataRecord(self.folder / "meta" / "signals" / entity.name)
