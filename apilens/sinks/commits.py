"""Parquet tables in slices, such as days, that change together by one small commit.

A change writes new folders and then one commit file, which names the folders
that count for every slice of every table.  Readers follow the newest commit: they
see all of a change or nothing of it, and slices that a change does not
touch keep their files.  Marks, small values such as the last batch that is
in the tables, are committed with them.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import _fs, remove

SLICE = "_slice"


class SlicedTables:
    """The tables under ``root``; each slice of a table is a list of folders, whose rows add up."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._made: set[str] = set()
        self._replaced: set[str] = set()
        self._commits_made: list[int] = []

    def _commits(self) -> list[int]:
        fs, path = _fs(self.spark, f"{self.root}/_commits")
        if not fs.exists(path):
            return []
        return sorted(int(s.getPath().getName()) for s in fs.listStatus(path) if re.fullmatch(r"[0-9]{20}", s.getPath().getName()))

    def state(self) -> dict:
        """{"tables": {table: {slice: [folder]}}, "marks": {name: value}, "commit": number} of the newest commit."""
        commits = self._commits()
        if not commits:
            return {"tables": {}, "marks": {}, "commit": 0}
        fs, path = _fs(self.spark, f"{self.root}/_commits/{commits[-1]:020d}")
        stream = fs.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return {**json.loads(text), "commit": commits[-1]}

    def read(self, table: str, schema: str | None = None, slices: Iterable[str] | None = None) -> DataFrame:
        """The rows of a table, or of some slices; with its schema, also a table that got none yet."""
        held = self.state()["tables"].get(table, {})
        chosen = held if slices is None else {s: held[s] for s in slices if s in held}
        paths = [f"{self.root}/{table}/{folder}" for folders in chosen.values() for folder in folders]
        if not paths and schema is not None:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read if schema is None else self.spark.read.schema(schema)).parquet(*paths)

    def change(self) -> Change:
        return Change(self)

    def _commit(self, before: int, state: dict) -> None:
        fs, pending = _fs(self.spark, f"{self.root}/_commits/.pending-{uuid.uuid4().hex}")
        out = fs.create(pending, False)
        try:
            out.write(bytearray(json.dumps(state).encode()))
        finally:
            out.close()
        _, final = _fs(self.spark, f"{self.root}/_commits/{before + 1:020d}")
        if fs.exists(final) or not fs.rename(pending, final):
            raise RuntimeError(f"another writer changed {self.root} first")
        self._tidy(state, before + 1)

    def _tidy(self, state: dict, commit: int) -> None:
        """Remove what this object wrote and an earlier change replaced; readers of the last commit keep their files."""
        for folder in self._replaced:
            remove(self.spark, f"{self.root}/{folder}")
        self._made -= self._replaced
        held = {f"{table}/{folder.split('/')[0]}" for table, slices in state["tables"].items()
                for folders in slices.values() for folder in folders}
        self._replaced = self._made - held
        self._commits_made.append(commit)
        for old in self._commits_made[:-2]:
            remove(self.spark, f"{self.root}/_commits/{old:020d}")
        self._commits_made = self._commits_made[-2:]


class Change:
    """Folders written for one commit; without ``commit`` nothing of them counts."""

    def __init__(self, tables: SlicedTables):
        self.tables, before = tables, tables.state()
        self.before = before.pop("commit")
        self.state = before

    def _write(self, table: str, rows: DataFrame, by: str | None) -> dict[str, str]:
        """Write rows to a new folder; {slice: folder}."""
        name = uuid.uuid4().hex[:16]
        path = f"{self.tables.root}/{table}/{name}"
        self.tables._made.add(f"{table}/{name}")
        if by is None:
            rows.write.parquet(path)
            return {"": name}
        rows.withColumn(SLICE, F.col(by)).write.partitionBy(SLICE).parquet(path)
        fs, folder = _fs(self.tables.spark, path)
        found = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
        return {unquote(f.removeprefix(f"{SLICE}=")): f"{name}/{f}" for f in found if f.startswith(SLICE)}

    def append(self, table: str, rows: DataFrame, by: str | None = None) -> list[str]:
        """Add rows to a table, dealt to slices by the text column ``by``; returns the slices that got rows."""
        new, held = self._write(table, rows, by), self.state["tables"].setdefault(table, {})
        for part, folder in new.items():
            held[part] = [*held.get(part, []), folder]
        return sorted(new)

    def replace(self, table: str, rows: DataFrame, by: str | None = None, slices: Sequence[str] = ()) -> list[str]:
        """Put rows in place of the slices that they belong to, and of ``slices`` in any case."""
        new, held = self._write(table, rows, by), self.state["tables"].setdefault(table, {})
        for part in {*slices} - new.keys():
            held.pop(part, None)
        held.update({part: [folder] for part, folder in new.items()})
        return sorted(new)

    def mark(self, name: str, value) -> None:
        self.state["marks"][name] = value

    def commit(self) -> None:
        """Make the change count; fails if another writer has committed since it began."""
        self.tables._commit(self.before, self.state)


class LatestRows:
    """A table that is only written to at its end, and of which the newest row of each key counts."""

    def __init__(self, spark: SparkSession, root: str, schema: str, keys: Sequence[str]):
        self.tables, self.schema, self.keys = SlicedTables(spark, root), f"{schema}, _nth BIGINT", list(keys)

    def put(self, rows: DataFrame) -> None:
        change = self.tables.change()
        change.append("rows", rows.withColumn("_nth", F.lit(change.before).cast("bigint")))
        change.commit()

    def read(self) -> DataFrame:
        rows = self.tables.read("rows", self.schema)
        values = [c for c in rows.columns if c not in (*self.keys, "_nth")]
        return (rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "_nth").alias("_newest"))
                .select(*self.keys, "_newest.*"))

    def fold(self) -> None:
        """Drop the rows that no longer count."""
        change = self.tables.change()
        change.replace("rows", self.read().withColumn("_nth", F.lit(change.before).cast("bigint")))
        change.commit()
