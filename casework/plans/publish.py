"""Publish several tables together as one version.

A store is a folder with the data of every version and a log. Tables are written
first; one small log entry then makes them current, all at the same moment. A
reader looks into the log once and takes all tables from the version it names,
so it never mixes versions, and a run that stops early changes nothing for it.

Every version has a label, such as the date of its run. A run that is repeated
under its label replaces what it left unfinished, or, if it had finished, does nothing.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Entry:
    """One line of the log: from ``number`` on, ``version`` is current."""

    number: int
    version: int
    label: str
    tables: tuple[str, ...]


class VersionStore:
    """Versions of a fixed set of tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")

    def _file_system(self):
        return self._path("log").getFileSystem(self.spark._jsc.hadoopConfiguration())

    def log(self) -> list[Entry]:
        """All entries, oldest first."""
        found = self._file_system().globStatus(self._path("log/entry-*")) or []
        paths = sorted(status.getPath().toString() for status in found)
        if not paths:
            return []
        lines = sorted(self.spark.read.text(paths, wholetext=True).collect())
        entries = [Entry(**{**entry, "tables": tuple(entry["tables"])}) for entry in (json.loads(line.value) for line in lines)]
        return sorted(entries, key=lambda entry: entry.number)

    def _append(self, entry: Entry) -> None:
        """Write the entry under another name first: renaming is one step, and fails when another run was faster."""
        files = self._file_system()
        draft, final = self._path(f"log/.draft-{uuid.uuid4().hex}"), self._path(f"log/entry-{entry.number:08d}")
        out = files.create(draft, False)
        out.write(bytearray(json.dumps(vars(entry)), "utf-8"))
        out.close()
        try:
            renamed = not files.exists(final) and files.rename(draft, final)
        except Py4JJavaError:
            renamed = False
        if not renamed:
            files.delete(draft, False)
            raise RuntimeError(f"another run has changed {self.root} at the same time; run again")

    def publish(self, tables: dict[str, DataFrame], label: str) -> int:
        """Write all ``tables`` and make them current; returns their version."""
        entries = self.log()
        for entry in entries:
            if entry.label == label:
                return entry.version
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{self.root}/data/{label}/{name}")
        version = max((entry.version for entry in entries), default=0) + 1
        self._append(Entry(len(entries) + 1, version, label, tuple(tables)))
        return version

    def current(self) -> int | None:
        """The version that readers get, None before the first one."""
        entries = self.log()
        return entries[-1].version if entries else None

    def go_back(self, version: int) -> None:
        """Make an earlier version current again; later ones stay readable by number."""
        entries = self.log()
        old = next((entry for entry in entries if entry.version == version), None)
        if old is None:
            raise ValueError(f"{self.root} has no version {version}")
        self._append(Entry(len(entries) + 1, version, old.label, old.tables))

    def read(self, version: int | None = None) -> dict[str, DataFrame]:
        """All tables of one version, the current one by default."""
        entries = self.log()
        chosen = [entry for entry in entries if version in (None, entry.version)]
        if not chosen:
            raise ValueError(f"{self.root} has no version {version or ''}".rstrip())
        entry = chosen[-1]
        return {name: self.spark.read.parquet(f"{self.root}/data/{entry.label}/{name}") for name in entry.tables}
