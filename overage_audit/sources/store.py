"""Committed table snapshots under one root folder.

Plain Parquet has no transactions, yet a load must change the charges and
disputes tables together or not at all, and an append must be safe to
restart. A :class:`SnapshotStore` gives that with a commit marker:

    <root>/<table>/v=<n>-<attempt>/part-*.parquet   rows written by version n
    <root>/_commits/<n>.json                       written last; names the folders

Each table in a commit is either replaced (``overwrite``: readers start at
this version) or extended (``append``: readers add this version's rows).
Every attempt writes to folders of its own, so nothing is ever overwritten
or deleted: data of an attempt without a marker (a crashed run) is simply
never read, and a job never overwrites the table it is reading. If two
writers race for one version, the second marker fails to commit. All file access goes
through the cluster's Hadoop file system, so the root can be any shared
folder the executors see.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

OVERWRITE = "overwrite"
APPEND = "append"


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Committed markers never change, so each is read from storage once.
        self._markers: dict[int, dict] = {}

    # Hadoop file system helpers ------------------------------------------
    def _path(self, p: str):
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(p)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _write_text(self, p: str, text: str) -> None:
        """Write a new file atomically: a uniquely named temporary file, then a
        rename that fails when ``p`` already exists."""
        fs, final = self._path(p)
        _, tmp = self._path(f"{p}.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        if fs.exists(final) or not fs.rename(tmp, final):
            raise OSError(f"could not commit {p}: another writer committed it first")

    def _read_text(self, p: str) -> str:
        fs, path = self._path(p)
        stream = fs.open(path)
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    # Commit log ------------------------------------------------------------
    def commits(self) -> list[dict]:
        """Committed versions in order, each ``{"version", "tables", "info"}``."""
        fs, path = self._path(f"{self.root}/_commits")
        if not fs.exists(path):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(path)]
        versions = sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())
        for v in versions:
            if v not in self._markers:
                self._markers[v] = json.loads(self._read_text(f"{self.root}/_commits/{v}.json"))
        return [self._markers[v] for v in versions]

    def latest_version(self) -> int:
        c = self.commits()
        return c[-1]["version"] if c else -1

    def new_table_dir(self, table: str, version: int) -> str:
        """A folder no earlier attempt used, for ``table`` at ``version``."""
        return f"{self.root}/{table}/v={version}-{uuid.uuid4().hex[:12]}"

    def commit(self, tables: dict[str, DataFrame], modes: dict[str, str] | None = None,
               info: dict | None = None) -> int:
        """Write every table of a new version, then its marker. Returns the version."""
        version = self.latest_version() + 1
        modes = modes or {}
        paths = {}
        for name, df in tables.items():
            paths[name] = self.new_table_dir(name, version)
            df.write.mode("errorifexists").parquet(paths[name])
        entry = {
            "version": version,
            "tables": {name: modes.get(name, OVERWRITE) for name in tables},
            "paths": paths,
            "info": info or {},
        }
        self._write_text(f"{self.root}/_commits/{version}.json", json.dumps(entry, sort_keys=True))
        return version

    def _committed_paths(self, table: str) -> list[tuple[int, str]]:
        """(version, folder) a reader of ``table`` must union, oldest first."""
        picked: list[tuple[int, str]] = []
        for c in self.commits():
            mode = c["tables"].get(table)
            if mode == OVERWRITE:
                picked = [(c["version"], c["paths"][table])]
            elif mode == APPEND:
                picked.append((c["version"], c["paths"][table]))
        return picked

    def versions_of(self, table: str) -> list[int]:
        """Committed versions a reader of ``table`` must union, oldest first."""
        return [v for v, _ in self._committed_paths(table)]

    def has(self, table: str) -> bool:
        return bool(self.versions_of(table))

    def read(self, table: str) -> DataFrame:
        """The current rows of ``table``, in one scan however many commits
        they came in."""
        committed = self._committed_paths(table)
        if not committed:
            raise FileNotFoundError(f"no committed version of {table} under {self.root}")
        return self.spark.read.parquet(*[path for _, path in committed])

    def compact(self, *tables: str) -> int:
        """Rewrite the current rows of ``tables`` as one overwrite version, so
        readers of long-lived append tables read one folder per table again.
        Earlier versions stay on storage untouched."""
        return self.commit({t: self.read(t) for t in tables}, {t: OVERWRITE for t in tables}, {"step": "compact"})

    def read_committed(self, table: str, **info) -> DataFrame | None:
        """Rows ``table`` received in the commit whose info matches ``info``
        (for example one micro-batch), or None when no such commit exists."""
        for c in self.commits():
            if table in c["paths"] and all(c["info"].get(k) == v for k, v in info.items()):
                return self.spark.read.parquet(c["paths"][table])
        return None
