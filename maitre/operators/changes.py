"""Inserts, updates and deletes as DataFrame transformations."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from maitre.operators.joins import skew_join, union_all, filter_by_keys
from maitre.operators.key_filter import should_split, split_by_keys
from maitre.runtime.files import address_of, get_input_files
from maitre.runtime.sizes import fits_one_task, is_broadcastable


class Tables(Protocol):
    """DataFrames keyed by table name, such as a dict, directory, warehouse or working copy."""

    def __getitem__(self, name: str) -> DataFrame: ...

    def __contains__(self, name: str) -> bool: ...


def append_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to ``table``. Both must have the same columns."""
    return table.unionByName(rows)


def delete_by_key(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Remove the rows of ``table`` that match ``keys``, joining on every column of ``keys``."""
    return skew_join(table, keys, keys.columns, "left_anti")


def update_by_key(table: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Update ``table`` from ``values``, which has one row per ``key``. Nulls also overwrite."""
    columns = [name for name in values.columns if name != key]
    joined = skew_join(table, values.select(key, struct(*columns).alias("_new")), key)
    updates = {name: expr(f"IF(_new IS NULL, {name}, _new.{name})") for name in columns}
    return joined.withColumns(updates).drop("_new")


def update_where(
    table: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Set ``values`` on the rows of ``table`` where ``condition`` is true."""
    updates = {
        name: when(condition, value).otherwise(col(name))
        for name, value in values.items()
    }
    return table.withColumns(updates)


def add_column_if_absent(table: DataFrame, name: str, data_type: str) -> DataFrame:
    """Add an all-null column to ``table`` unless the column already exists."""
    return (
        table
        if name in table.columns
        else table.withColumn(name, lit(None).cast(data_type))
    )


def partition_by_range(rows: DataFrame, key: str) -> DataFrame:
    """Range-partition and sort ``rows`` so each output file covers a narrow range of ``key``."""
    return rows.repartitionByRange(key).sortWithinPartitions(key)


class Edit(NamedTuple):
    """An update or delete that can affect only the rows matching ``keys``.

    ``joined``, if known, is the only data that ``apply`` joins to the table.
    """

    keys: DataFrame
    apply: Callable[[DataFrame], DataFrame]
    joined: DataFrame | None = None


@dataclass(frozen=True)
class Change:
    """The state of a table after a series of edits.

    Unless ``whole`` marks a full overwrite, ``result`` equals the original table with ``edits``
    applied and ``added`` appended, so untouched files do not need to be rewritten.
    """

    result: DataFrame
    whole: bool = False
    added: DataFrame | None = None
    edits: tuple[Edit, ...] = ()

    def adding(self, rows: DataFrame) -> "Change":
        """Return a copy of this change with ``rows`` inserted."""
        added = rows if self.added is None else append_rows(self.added, rows)
        return replace(self, result=append_rows(self.result, rows), added=added)

    def editing(self, edit: Edit) -> "Change":
        """Return a copy of this change with an update or delete applied."""
        added = None if self.added is None else edit.apply(self.added)
        return replace(
            self, result=edit.apply(self.result), added=added, edits=(*self.edits, edit)
        )

    def is_shuffle_free(self) -> bool:
        """Return whether every edit is small enough to broadcast, so no stored row is shuffled."""
        return all(
            edit.joined is not None and is_broadcastable(edit.joined)
            for edit in self.edits
        )

    def touched_files(self, table: DataFrame) -> set[str]:
        """Return the files of the original ``table`` that contain an edited key.

        A small table is not scanned: all of its files are returned if any edit has keys.
        """
        if fits_one_task(table):
            is_noop = all(edit.keys.isEmpty() for edit in self.edits)
            return set() if is_noop else set(get_input_files(table))
        with_path = table.withColumn(
            "_file", table.metadataColumn("_metadata")["file_path"]
        )
        path_dfs = (
            filter_by_keys(with_path, edit.keys).select("_file").distinct()
            for edit in self.edits
        )
        return {address_of(path) for df in path_dfs for (path,) in df.collect()}

    def replacing(self, old_rows: DataFrame) -> DataFrame:
        """Return the rows that replace the touched files: edited ``old_rows`` plus any inserts.

        Small edits are applied in a single pass as the files are rewritten. With larger edits, only
        the rows of a large table that no edit can affect are copied without a shuffle.
        """
        if self.is_shuffle_free():
            unshuffled = self._edited(old_rows)
            rows = self.added
            if rows is None:
                return unshuffled
        else:
            rows, unshuffled = self._affected(old_rows)
            rows = self._edited(rows)
            rows = rows if self.added is None else append_rows(rows, self.added)
        rows = (
            rows
            if fits_one_task(old_rows)
            else partition_by_range(rows, self.edits[0].keys.columns[0])
        )
        return rows if unshuffled is None else append_rows(unshuffled, rows)

    def _edited(self, rows: DataFrame) -> DataFrame:
        for edit in self.edits:
            rows = edit.apply(rows)
        return rows

    def _affected(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``rows`` into possibly affected and unaffected rows, if splitting is worthwhile."""
        if not all(should_split(rows, edit.keys) for edit in self.edits):
            return rows, None
        affected_dfs = []
        for edit in self.edits:
            matching, rows = split_by_keys(rows, edit.keys)
            affected_dfs.append(matching)
        return union_all(affected_dfs), rows


class WorkingCopy:
    """Tables with staged changes. Reads reflect the changes; the source tables are not modified."""

    def __init__(self, tables: Tables):
        self._tables = tables
        self.changes: dict[str, Change] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self._change(name).result

    def __contains__(self, name: str) -> bool:
        return name in self.changes or name in self._tables

    def put(self, name: str, rows: DataFrame) -> None:
        """Create or overwrite a table with ``rows``."""
        self.changes[name] = Change(rows, whole=True)

    def put_if_absent(self, name: str, rows: DataFrame) -> None:
        """Create a table from ``rows`` if it does not exist."""
        if name not in self:
            self.put(name, rows)

    def insert(self, name: str, rows: DataFrame) -> None:
        """Append ``rows``, creating the table if it does not exist."""
        if name in self:
            self.changes[name] = self._change(name).adding(rows)
        else:
            self.put(name, rows)

    def insert_missing(self, name: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Append only the ``rows`` whose ``keys`` are not already in the table."""
        if name in self:
            rows = delete_by_key(rows, self[name].select(*keys).distinct())
        self.insert(name, rows)

    def edit(
        self,
        name: str,
        keys: DataFrame,
        apply: Callable[[DataFrame], DataFrame],
        joined: DataFrame | None = None,
    ) -> None:
        """Transform a table with ``apply``, which may change only the rows matching ``keys``."""
        self.changes[name] = self._change(name).editing(Edit(keys, apply, joined))

    def delete(self, name: str, keys: DataFrame) -> None:
        """Delete the rows matching ``keys``."""
        self.edit(name, keys, lambda rows: delete_by_key(rows, keys), keys)

    def take(self, name: str, keys: DataFrame) -> DataFrame:
        """Delete and return the rows matching ``keys``."""
        deleted = filter_by_keys(self[name], keys)
        self.delete(name, keys)
        return deleted

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``rows``, replacing all rows with the same ``keys``. Create the table if needed."""
        if name in self:
            self.delete(name, rows.select(*keys))
        self.insert(name, rows)

    def update(self, name: str, values: DataFrame, key: str) -> None:
        """Update every matching row from ``values``, which has one row per ``key``."""
        self.edit(
            name,
            values.select(key),
            lambda rows: update_by_key(rows, values, key),
            values,
        )

    def _change(self, name: str) -> Change:
        return self.changes.get(name) or Change(self._tables[name])
