"""Read the shop's operational tables from Parquet files or the live database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tallyhouse.entities import Entity
from tallyhouse.functions.sql import literal, quoted
from tallyhouse.functions.times import DAY, from_micros, to_utc
from tallyhouse.operators.extraction import extract

_HISTOGRAM_BINS = 4096


class Source(Protocol):
    def changes(
        self,
        entity: Entity,
        watermark: datetime | None = None,
        column: str = "updated_at",
    ) -> DataFrame:
        """Return the entity's rows where ``column`` is strictly after the watermark, or all rows if it is None."""


@dataclass(frozen=True)
class ParquetSource:
    """A source backed by a folder with one Parquet file or subfolder per table."""

    spark: SparkSession
    folder: str
    file_name: str = "src_{entity}.parquet"

    def changes(
        self,
        entity: Entity,
        watermark: datetime | None = None,
        column: str = "updated_at",
    ) -> DataFrame:
        path = f"{self.folder.rstrip('/')}/{self.file_name.format(entity=entity.name)}"
        return extract(
            self.spark.read.schema(entity.source_schema).parquet(path),
            watermark,
            column,
        )


@dataclass(frozen=True)
class CutoffSource:
    """A source wrapper that filters out rows timestamped after ``cutoff``, deferring them to a later run.

    Using the current time as the cutoff prevents an incorrectly future-dated row from advancing the watermark.
    """

    source: Source
    cutoff: datetime

    def changes(
        self,
        entity: Entity,
        watermark: datetime | None = None,
        column: str = "updated_at",
    ) -> DataFrame:
        return _apply_cutoff(
            self.source.changes(entity, watermark, column), column, self.cutoff
        )


@dataclass(frozen=True)
class DatabaseSource:
    """A JDBC source read over parallel connections. The database must be reachable from all executors.

    All columns are read, so a column added to a source table is ingested into bronze without warning.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    """Additional Spark JDBC options, such as ``user`` and ``password``."""
    table_name: str = "{entity}"
    connections: int = 8
    identifier_quote: str = '"'

    def changes(
        self,
        entity: Entity,
        watermark: datetime | None = None,
        column: str = "updated_at",
    ) -> DataFrame:
        table = self.table_name.format(entity=entity.name)
        key = self._name("id")
        ts_col = self._name(column)
        from_clause = table
        if watermark is not None:
            # The database interprets this literal in its own time zone; a one-day lookback covers any offset.
            from_clause += f" WHERE {ts_col} > {{ts '{to_utc(watermark) - DAY:%Y-%m-%d %H:%M:%S}'}}"
        bounds = self._query(
            from_clause,
            first_id=f"MIN({key})",
            last_id=f"MAX({key})",
            newest=f"MAX({ts_col})",
        )
        min_id, max_id, max_micros = bounds.selectExpr(
            "first_id", "last_id", "unix_micros(timestamp(newest))"
        ).first()

        splits = [] if min_id is None else self._cuts(from_clause, int(max_id - min_id))
        lower = ["1 = 1", *(f"{key} >= {s}" for s in splits)]
        upper = [*(f"{key} < {s}" for s in splits), "1 = 1"]
        df = self._reader().jdbc(
            self.url,
            table,
            predicates=[" AND ".join(pair) for pair in zip(lower, upper)],
        )
        # The connections do not share a snapshot. A row updated mid-read could advance the watermark past
        # changes in partitions that were already read, so defer such rows to the next run.
        return _apply_cutoff(
            extract(df, watermark, column), column, from_micros(max_micros)
        )

    def _cuts(self, from_clause: str, id_span: int) -> list[int]:
        """Compute id split points that balance row counts across the JDBC partitions.

        Equal-width ranges would be skewed because most changes affect recent ids.
        """
        key = self._name("id")
        binned = f"(SELECT {key}, FLOOR({key} / {id_span // _HISTOGRAM_BINS + 1}) AS bin_no FROM {from_clause}) binned"
        bins = sorted(
            self._query(
                f"{binned} GROUP BY bin_no", first_id=f"MIN({key})", total="COUNT(*)"
            ).collect()
        )
        rows_per_partition = (
            sum(int(row_count) for _, row_count in bins) / self.connections
        )
        splits, cumulative_rows = [], 0
        for first_id, row_count in bins:
            if cumulative_rows >= rows_per_partition * (len(splits) + 1):
                splits.append(int(first_id))
            cumulative_rows += int(row_count)
        return splits

    def _query(self, from_clause: str, **aggregates: str) -> DataFrame:
        """Push an aggregate query down to the database."""
        select_list = ", ".join(
            f"{expression} AS {name}" for name, expression in aggregates.items()
        )
        reader = (
            self._reader()
            .format("jdbc")
            .options(url=self.url, query=f"SELECT {select_list} FROM {from_clause}")
        )
        return reader.load().toDF(*aggregates)

    def _name(self, column: str) -> str:
        quote = self.identifier_quote
        return quote + column.replace(quote, quote * 2) + quote

    def _reader(self) -> DataFrameReader:
        return self.spark.read.options(**{"fetchsize": "10000", **self.options})


def _apply_cutoff(df: DataFrame, column: str, cutoff: datetime | None) -> DataFrame:
    return df.filter(
        f"{quoted(column)} <= {literal(cutoff)} OR {quoted(column)} IS NULL"
    )
