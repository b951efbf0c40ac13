"""Parquet tables with atomic commits, so an interrupted job cannot leave a table partially written.

Overwriting a Parquet folder deletes it first, and Spark cannot overwrite a path it is reading. Each write therefore
goes to a new numbered folder and becomes visible once a marker file of the same name is added to ``commits``. Readers
see a consistent snapshot from before or after a write, and their files are never modified or deleted mid-read.

There is no locking. Appends may run concurrently with any write that explicitly lists the commits it replaces; other
concurrent writes are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tallyhouse.files import Location, NewFolder
from tallyhouse.frames import read_parquet, write_parquet
from tallyhouse.functions.ranges import id_range

_WRITE_NAME_PATTERN = re.compile(r"\d{10}-[0-9a-f]+")
# Small row groups allow parallel reads: each is read by one task, and the 128 MB default usually spans a whole file.
_WRITE_OPTIONS = {"parquet.block.size": str(8 << 20)}


@dataclass(frozen=True)
class Commit:
    """A committed write, as recorded in its marker file."""

    name: str
    parts: list[str]
    """Parquet folder paths: relative to the table, or absolute for registered external files."""
    schema: dict[str, Any] | None
    notes: dict[str, Any]
    """Writer-defined metadata for the next run. Stored in the marker, so it is committed atomically with the rows."""
    is_whole_table: bool
    replaces: list[str]
    """Names of the earlier commits that this one supersedes."""


@dataclass(frozen=True)
class PendingWrite:
    """Data that has been written but not yet committed."""

    folder: NewFolder
    schema: StructType
    measured: dict[str, Any]

    def discard(self) -> None:
        self.folder.remove()


class StoredTable:
    """Base class for reading a table. If ``schema`` is omitted, the schema of the written data is used."""

    def __init__(self, folder: Location, schema: StructType | None = None) -> None:
        self.spark = folder.spark
        self.folder = folder
        self.markers = folder / "commits"
        self.schema = schema
        self._opened: dict[str, Commit] = {}

    def commits(self) -> Iterator[Commit]:
        """Yield the table's active commits, newest first."""
        replaced: set[str] = set()
        for name in reversed(self._committed_names()):
            if name in replaced:
                continue
            if name not in self._opened:
                self._opened[name] = Commit(**self._marker(name).read_json())
            yield (commit := self._opened[name])
            if commit.is_whole_table:
                return
            replaced.update(commit.replaces)

    def notes(self) -> dict[str, Any]:
        """Return the metadata of the latest commit."""
        return next((commit.notes for commit in self.commits()), {})

    def version(self) -> str | None:
        """Return the name of the latest commit."""
        return next((commit.name for commit in self.commits()), None)

    def read(self, commits: Iterable[Commit] | None = None) -> DataFrame:
        """Read the current snapshot of the table, or only the given subset of its :meth:`commits`."""
        return self._read_parts(self.parts(commits))

    def parts(self, commits: Iterable[Commit] | None = None) -> list[str]:
        """Return the data paths of the active or given commits. Metadata-only commits leave the paths unchanged."""
        return sorted(
            {
                part
                for commit in (self.commits() if commits is None else commits)
                for part in commit.parts
            }
        )

    def superseded(self) -> list[str]:
        """List the folders and markers superseded by later commits. They can be deleted once no reader uses them."""
        active_commits = list(self.commits())
        last_overwrite = next(
            (commit.name for commit in active_commits if commit.is_whole_table), ""
        )
        replaced = {name for commit in active_commits for name in commit.replaces}
        referenced = {part.partition("/")[0] for part in self.parts(active_commits)}
        written = set(filter(_WRITE_NAME_PATTERN.fullmatch, self.folder.names()))
        candidates = [
            (name, self.folder / name) for name in sorted(written - referenced)
        ]
        candidates += [(name, self._marker(name)) for name in self._committed_names()]
        return [
            location.uri
            for name, location in candidates
            if name < last_overwrite or name in replaced
        ]

    def _read_parts(self, parts: Iterable[str]) -> DataFrame:
        paths = [part if ":" in part else (self.folder / part).uri for part in parts]
        return read_parquet(self.spark, paths, self._schema())

    def _schema(self) -> StructType:
        if self.schema is not None:
            return self.schema
        for commit in self.commits():
            return StructType.fromJson(commit.schema)
        raise FileNotFoundError(f"no table has been written to {self.folder.uri}")

    def _marker(self, name: str) -> Location:
        return self.markers / f"{name}.json"

    def _committed_names(self) -> list[str]:
        return list(
            filter(
                _WRITE_NAME_PATTERN.fullmatch,
                (name.removesuffix(".json") for name in self.markers.names()),
            )
        )

    def _new_folder(self) -> NewFolder:
        last_version = max(
            (int(name.partition("-")[0]) for name in self._committed_names()), default=0
        )
        return self.folder.new_folder(f"{last_version + 1:010}")

    def _commit(
        self,
        pending: PendingWrite | None,
        parts: list[str],
        notes: dict[str, Any],
        *,
        is_whole_table: bool = False,
        replaces: Iterable[str] = (),
    ) -> Commit:
        folder, schema = (
            (pending.folder, pending.schema)
            if pending
            else (self._new_folder(), self._schema())
        )
        stored_schema = schema.jsonValue() if self.schema is None else None
        commit = Commit(
            folder.name, parts, stored_schema, notes, is_whole_table, sorted(replaces)
        )
        self._marker(commit.name).write_json(vars(commit))
        return commit


class Table(StoredTable):
    """A table that supports appends and full overwrites."""

    def append(self, rows: DataFrame, **notes: Any) -> Commit:
        return self.commit(self.draft(rows), **notes)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        pending = self.draft(rows)
        self._commit(pending, [pending.folder.name], notes, is_whole_table=True)

    def draft(
        self, rows: DataFrame, keep: str = "true", **measures: str
    ) -> PendingWrite:
        """Compute the SQL aggregates in ``measures`` over all rows and write the rows that match ``keep``.

        The caller must commit or discard the pending write.
        """
        folder = self._new_folder()
        schema = self.schema or rows.schema
        metrics = write_parquet(
            rows,
            folder,
            measures,
            keep=keep,
            columns=schema.names,
            options=_WRITE_OPTIONS,
        )
        return PendingWrite(folder, schema, metrics)

    def commit(
        self, pending: PendingWrite, replacing: Sequence[Commit] = (), **notes: Any
    ) -> Commit:
        """Commit a pending write, superseding only the source commits listed in ``replacing``, if any."""
        names = {
            name for commit in replacing for name in (commit.name, *commit.replaces)
        }
        return self._commit(
            pending,
            [pending.folder.name],
            notes,
            replaces=names and names & {*self._committed_names()},
        )

    def adopt(self, location: Location, **notes: Any) -> None:
        """Register existing Parquet files without copying or modifying them. Repeat calls do not duplicate rows."""
        self._commit(None, [location.absolute_uri()], notes)


class MetadataRecord(StoredTable):
    """A metadata-only table that can be read and written without a Spark job."""

    def __init__(self, folder: Location) -> None:
        super().__init__(folder, StructType())

    def write(self, **notes: Any) -> None:
        self._commit(None, [], notes, is_whole_table=True)


class RangedTable(StoredTable):
    """A table partitioned by the :func:`~tallyhouse.functions.ranges.id_range` of its key.

    A write overwrites only the affected partitions. Ids are assigned sequentially and most changes affect recent
    rows, so these are usually the highest few ranges.
    """

    def __init__(
        self, folder: Location, key: str, schema: StructType | None = None
    ) -> None:
        super().__init__(folder, schema)
        self.key = key

    def ranges(self) -> dict[int, str]:
        """Map the first id of each range to its partition path."""
        return {int(part.rpartition("=")[2]): part for part in self.parts()}

    def read_ranges(self, ranges: Collection[int]) -> DataFrame:
        return self._read_parts(
            part for first_id, part in self.ranges().items() if first_id in ranges
        )

    def ranges_where(self, condition: str = "true") -> str:
        """Build a SQL aggregate that collects the id ranges of rows matching ``condition``."""
        return f"collect_set(IF({condition}, {id_range(self.key)}, NULL))"

    def placed(self, rows: DataFrame, kept: DataFrame | None = None) -> DataFrame:
        """Rebalance new rows by ``id_range`` and union them with the existing ``kept`` rows, which are not shuffled."""
        select_exprs = ("*", f"{id_range(self.key)} AS id_range")
        # Rebalancing splits large ranges by the advisory partition size, avoiding both oversized and small files.
        rebalanced = rows.selectExpr(*select_exprs).hint("rebalance", "id_range")
        return (
            rebalanced
            if kept is None
            else rebalanced.unionByName(kept.selectExpr(*select_exprs))
        )

    def draft(
        self, rows: DataFrame, kept: DataFrame | None = None, **measures: str
    ) -> PendingWrite:
        folder = self._new_folder()
        schema = self.schema or rows.schema
        partitioned = self.placed(rows, kept)
        measures = {**measures, "ranges": "collect_set(id_range)"}
        metrics = write_parquet(
            partitioned,
            folder,
            measures,
            columns=schema.names,
            partition_by=["id_range"],
            options=_WRITE_OPTIONS,
        )
        return PendingWrite(folder, schema, metrics)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        self.commit_ranges(self.draft(rows), self.ranges(), **notes)

    def commit_ranges(
        self,
        pending: PendingWrite | None,
        replaced_ranges: Collection[int] = (),
        **notes: Any,
    ) -> None:
        """Overwrite ``replaced_ranges`` with a pending write. If neither is given, only the metadata changes."""
        parts = {
            first_id: part
            for first_id, part in self.ranges().items()
            if first_id not in replaced_ranges
        }
        if pending:
            parts |= {
                first_id: f"{pending.folder.name}/id_range={first_id}"
                for first_id in pending.measured["ranges"]
            }
        self._commit(pending, list(parts.values()), notes, is_whole_table=True)

    def replace_keys(
        self, rows: DataFrame, keys: DataFrame, ranges: Collection[int], **notes: Any
    ) -> None:
        """Within the given ranges, delete the existing rows that match ``keys`` and insert ``rows``.

        Unmatched rows are copied to the new files. They are not shuffled as long as Spark can estimate the size of
        ``keys`` and it is within the broadcast threshold. If ``ranges`` is empty, no data files are written.
        """
        if ranges:
            existing = self.read_ranges(ranges)
            unchanged = existing.join(keys.select(self.key), self.key, "left_anti")
            self.commit_ranges(
                self.draft(rows.select(*existing.columns), unchanged), ranges, **notes
            )
        elif notes:
            self.commit_ranges(None, **notes)
