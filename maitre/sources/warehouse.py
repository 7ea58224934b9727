"""A versioned output directory with atomic multi-table commits.

Spark writes each table's new data to a new directory, ``<table>/version=<id>``. Once all writes
have succeeded, a small manifest in ``_manifests`` records the paths that make up every table, and
readers load those paths. Nothing is overwritten or deleted, so a failed run leaves the previous
version intact and can be retried.

Unchanged files stay in the manifest, including those in the source directory. An append writes only
the new rows, and an update or delete rewrites only the files containing its keys (copy-on-write).
"""

import json
import logging
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial
from posixpath import dirname
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from maitre.operators.changes import Change, WorkingCopy
from maitre.operators.joins import union_all
from maitre.runtime.concurrency import run_concurrently
from maitre.runtime.files import SharedPath, get_input_files
from maitre.runtime.scratch import scratch_scope, new_scratch_path
from maitre.runtime.sizes import estimate_size_bytes
from maitre.sources.tables import TableFolder

log = logging.getLogger(__name__)

# Replaces the warehouse root in manifest paths, so that the warehouse can be relocated.
_RELATIVE_PATH_PREFIX = "./"
# Writing an empty DataFrame produces one schema-only file, which is smaller than this.
_MAX_EMPTY_BYTES = 8_000


@dataclass(frozen=True)
class WriteLayout:
    """The file format and partition columns used to write a table."""

    file_format: str = "parquet"
    partition_by: Sequence[str] = ()


@dataclass(frozen=True)
class _ManifestEntry:
    """A table's metadata in a manifest. ``paths`` may be directories or individual files."""

    schema: dict
    paths: Sequence[str]
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()


class Warehouse:
    """The tables published in ``output_dir``, overlaid on the unchanged ones in ``source_dir``.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``, and ``source_dir``
    to the source recorded in the latest version. Draft versions are visible only if ``drafts`` is
    set. Only one writer may publish at a time; a commit from a stale writer is rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str | None,
        output_dir: str | None = None,
        drafts: bool = False,
    ):
        self.spark = spark
        self._drafts = drafts
        output_dir = output_dir or new_scratch_path(spark, "output")
        self.folder = SharedPath(spark, str(output_dir)).absolute()
        self._version, manifest = self._last_manifest(drafts)
        self.progress: dict[str, object] = manifest["progress"]
        self._entries = {
            name: _relocate_entry(
                _ManifestEntry(**entry), _RELATIVE_PATH_PREFIX, f"{self.folder}/"
            )
            for name, entry in manifest["tables"].items()
        }
        self._opened: dict[str, DataFrame] = {}

        source_path = (
            SharedPath(spark, str(source_dir)).absolute() if source_dir else self.folder
        )
        self.source_dir = (
            manifest["source"] if source_path == self.folder else source_path
        )
        self.source: TableFolder | Warehouse = TableFolder(spark, self.folder)
        if self.source_dir:
            self.source = open_tables(spark, self.source_dir)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._entries:
            return self.source[name]
        if name not in self._opened:
            self._opened[name] = self._read(
                self._entries[name], self._entries[name].paths
            )
        return self._opened[name]

    def __contains__(self, name: str) -> bool:
        return name in self._entries or name in self.source

    def opened_in(self, spark: SparkSession) -> "Warehouse":
        """Reopen this warehouse in another session."""
        return Warehouse(spark, self.source_dir, self.folder, self._drafts)

    def input_path(self, name: str) -> str | None:
        """Return a table's input path, or None if a job has published the table."""
        return None if name in self._entries else self.source.input_path(name)

    def holds_all_of(self, name: str) -> bool:
        """Return whether a table is published here and references no source files."""
        entry = self._entries.get(name)
        return bool(entry) and all(
            path.startswith(f"{self.folder}/") for path in entry.paths
        )

    @contextmanager
    def editing(self, **options) -> Iterator[WorkingCopy]:
        """Yield a working copy and ``publish`` it with ``options`` if the block succeeds.

        Data materialized inside the block is deleted on exit; read results from the warehouse.
        """
        with scratch_scope(self.spark):
            tables = WorkingCopy(self)
            yield tables
            self.publish(tables, **options)

    def publish(
        self,
        tables: WorkingCopy | Mapping[str, DataFrame],
        layouts: Mapping[str, WriteLayout] | None = None,
        progress: Mapping[str, object] | None = None,
        draft: bool = False,
    ) -> None:
        """Write a working copy's changes, or full tables by name, and commit them as one version.

        ``progress`` markers are stored in the manifest, so they commit atomically with the data.
        """
        if isinstance(tables, WorkingCopy):
            changes = tables.changes
        else:
            changes = {name: Change(rows, whole=True) for name, rows in tables.items()}
        version = self._version + 1
        version_dir = f"version={version:010d}-{uuid4().hex[:8]}"
        writes = {
            name: partial(
                self._write, name, change, version_dir, (layouts or {}).get(name)
            )
            for name, change in changes.items()
        }
        entries = self._entries | run_concurrently(self.spark, writes)

        merged_progress = {**self.progress, **(progress or {})}
        serialized_entries = {
            name: asdict(
                _relocate_entry(entry, f"{self.folder}/", _RELATIVE_PATH_PREFIX)
            )
            for name, entry in entries.items()
        }
        manifest = {
            "draft": draft,
            "source": self.source_dir,
            "progress": merged_progress,
            "tables": serialized_entries,
        }
        self._manifest(version).create(json.dumps(manifest, indent=1).encode())
        self._version, self._entries, self.progress, self._opened = (
            version,
            entries,
            merged_progress,
            {},
        )
        log.info(
            "Saved version %d of %s with %s", version, self.folder, sorted(changes)
        )

    def _write(
        self, name: str, change: Change, version_dir: str, layout: WriteLayout | None
    ) -> _ManifestEntry:
        """Write the data files for a change and return the table's updated manifest entry."""
        folder = f"{self.folder}/{name}/{version_dir}"
        entry = None if change.whole else self._stored(name)
        if entry is None or (entry.partition_by and change.edits):
            layout = layout or entry or self._entries.get(name) or WriteLayout()
            schema = change.result.schema.toNullable().jsonValue()
            entry = _ManifestEntry(
                schema, [folder], layout.file_format, layout.partition_by
            )
            _save(change.result, entry, folder)
            return entry

        replaced_files = change.touched_files(self[name])
        rows = (
            change.replacing(self._read(entry, replaced_files))
            if replaced_files
            else change.added
        )
        if rows is None:
            return entry
        _save(rows, entry, folder)
        retained_paths = (
            _exclude_files(entry.paths, get_input_files(self[name]), replaced_files)
            if replaced_files
            else entry.paths
        )
        written_df = self._read(entry, [folder])
        skip_empty_output = (
            retained_paths
            and estimate_size_bytes(written_df) < _MAX_EMPTY_BYTES
            and written_df.isEmpty()
        )
        return replace(
            entry,
            paths=retained_paths if skip_empty_output else [*retained_paths, folder],
        )

    def _stored(self, name: str) -> _ManifestEntry | None:
        """Look up a table's entry here or in the source; None for inputs with subdirectories."""
        if name in self._entries:
            return self._entries[name]
        if isinstance(self.source, Warehouse):
            return self.source._stored(name)
        path = self.source.input_path(name)
        rows = self.source[name]
        is_flat = all(path in (file, dirname(file)) for file in get_input_files(rows))
        return _ManifestEntry(rows.schema.jsonValue(), [path]) if is_flat else None

    def _read(self, entry: _ManifestEntry, paths: Collection[str]) -> DataFrame:
        schema = StructType.fromJson(entry.schema)
        # Partition discovery requires a single root, so load partitioned paths separately.
        path_groups = (
            [[path] for path in paths] if entry.partition_by else [list(paths)]
        )
        dfs = (
            self.spark.read.load(group, entry.file_format, schema)
            for group in path_groups
        )
        return union_all(dfs).select(*schema.names)

    def _last_manifest(self, drafts: bool) -> tuple[int, dict]:
        """Return the highest version number in use and the latest visible manifest."""
        file_names = SharedPath(self.spark, f"{self.folder}/_manifests").names()
        versions = [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]
        manifests = (
            json.loads(self._manifest(version).read_text())
            for version in versions[::-1]
        )
        visible_manifests = (
            manifest for manifest in manifests if drafts or not manifest["draft"]
        )
        empty_manifest = {"source": None, "progress": {}, "tables": {}}
        return max(versions, default=0), next(visible_manifests, empty_manifest)

    def _manifest(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.folder}/_manifests/{version:010d}.json")


def open_tables(spark: SparkSession, folder: str) -> Warehouse:
    """Open a directory of input tables, or the output directory of earlier jobs, for reading."""
    return Warehouse(spark, None, folder)


def _save(rows: DataFrame, entry: _ManifestEntry, folder: str) -> None:
    conformed_df = rows.to(StructType.fromJson(entry.schema))
    conformed_df.write.format(entry.file_format).partitionBy(*entry.partition_by).save(
        folder
    )


def _exclude_files(
    paths: Sequence[str], files: Sequence[str], replaced_files: set[str]
) -> list[str]:
    """Remove ``replaced_files`` from ``paths``, expanding affected directories to their other files."""
    affected_dirs = {dirname(file) for file in replaced_files}
    unaffected_paths = [
        path
        for path in paths
        if path not in affected_dirs and dirname(path) not in affected_dirs
    ]
    return unaffected_paths + [
        file
        for file in files
        if dirname(file) in affected_dirs and file not in replaced_files
    ]


def _relocate_entry(
    entry: _ManifestEntry, old_prefix: str, new_prefix: str
) -> _ManifestEntry:
    paths = [
        (
            new_prefix + path.removeprefix(old_prefix)
            if path.startswith(old_prefix)
            else path
        )
        for path in entry.paths
    ]
    return replace(entry, paths=paths)
