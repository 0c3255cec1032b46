"""A folder of Parquet tables with checked, restart-safe publishing.

Each table lives in ``<root>/<name>/`` as numbered versions ``v=<n>``.  A
version is visible to readers only after a ``_published`` marker is written
into it, which happens after the data is fully written and its checks
(unique key, no NULL in required columns) have passed on the written files.
So:

* a stopped or failed write leaves an unpublished folder that readers skip,
  and a rerun simply writes the next version;
* a table holding a repeated key or a NULL required value is never published;
* a job may read a table and publish its replacement in one run, because the
  new version goes to a new folder.

An *append* version holds only the rows it adds and carries an ``_append``
marker; readers union it with the versions before it, back to the last full
version.  So appending a small batch writes only the batch, not the table.

A *partial* version replaces some partitions, for example the months that a merge
touches; its ``_replaced`` marker lists them.  Readers take these from it, and all
others from the versions before it.

A *merge* version holds rows that take the place of older ones with the same key; its
``_merged`` marker names the key.  It also holds the rows of the merges just before it, so
readers look up keys in one version, however many small merges follow each other.

Older versions are kept; nothing is deleted.

With a ``database``, each table is also a name in that catalog database. The
name is pointed at the new version on publishing, so SQL and views over it
follow every write.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

PUBLISHED_MARKER = "_published"
APPEND_MARKER = "_append"
REPLACED_MARKER = "_replaced"
MERGED_MARKER = "_merged"


class TableCheckError(ValueError):
    """Raised when a table would be published with a repeated key or a NULL required value."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, target = _fs(spark, path)
    return bool(fs.exists(target))


def key_violations(df: DataFrame, key: list[str]) -> int:
    """Number of key values stored more than once (0 when the key is unique)."""
    dup = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return dup.count()


def check_unique(name: str, rows: DataFrame, key: list[str] | None) -> None:
    """Raise a TableCheckError where a key repeats."""
    if key and (repeated := key_violations(rows, key)):
        raise TableCheckError(f"{name}: {repeated} key value(s) of {key} stored more than once; not published")


def check_rows(name: str, rows: DataFrame, key: list[str], required: list[str]) -> None:
    """Raise a TableCheckError where a key repeats or a required value is NULL, before anything is written."""
    check_unique(name, rows, key)
    nulls = rows.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in required]).first().asDict()
    if any(nulls.values()):
        raise TableCheckError(f"{name}: NULL in required column(s) { {c: n for c, n in nulls.items() if n} }; not published")


def only(column: str, values: list[str | None]) -> str:
    """SQL condition, never null, that ``column`` holds one of the given texts or null."""
    texts = ", ".join("'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values if value is not None)
    tests = [f"coalesce({column} IN ({texts}), false)"] * bool(texts) + [f"{column} IS NULL"] * (None in values)
    return "(" + (" OR ".join(tests) or "false") + ")"


@dataclass
class TableStore:
    spark: SparkSession
    root: str
    database: str | None = None

    def table_dir(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _list_versions(self, name: str) -> list[tuple[int, bool]]:
        fs, base = _fs(self.spark, self.table_dir(name))
        if not fs.exists(base):
            return []
        out = []
        for status in fs.listStatus(base):
            fname = status.getPath().getName()
            if status.isDirectory() and fname.startswith("v="):
                published = fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), PUBLISHED_MARKER))
                out.append((int(fname[2:]), bool(published)))
        return sorted(out)

    def current_version(self, name: str) -> int | None:
        published = [v for v, ok in self._list_versions(name) if ok]
        return published[-1] if published else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def version_path(self, name: str, version: int) -> str:
        return f"{self.table_dir(name)}/v={version}"

    def _marker(self, name: str, version: int, marker: str) -> str | None:
        """What a marker of a version says; None where the version lacks it."""
        fs, path = _fs(self.spark, f"{self.version_path(name, version)}/{marker}")
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        content = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        stream.close()
        return content

    def version_chain(self, name: str) -> list[tuple[int, str]]:
        """Published versions that make up the current table, newest first, each with the SQL condition on its current rows."""
        published = [v for v, ok in self._list_versions(name) if ok]
        chain: list[tuple[int, str]] = []
        current = "true"
        merged = None
        for version in reversed(published):
            key = self._marker(name, version, MERGED_MARKER)
            if key and key == merged:  # the newer merge holds these rows
                continue
            chain.append((version, current))
            merged = key
            if key:
                keys = f"SELECT {key} AS merged_key FROM parquet.`{self.version_path(name, version)}`"
                current += f" AND NOT EXISTS (SELECT 1 FROM ({keys}) WHERE merged_key = {key})"
            elif replaced := self._marker(name, version, REPLACED_MARKER):
                current += f" AND NOT {only(*json.loads(replaced))}"
            elif self._marker(name, version, APPEND_MARKER) is None:
                break
        return chain

    def read(self, name: str) -> DataFrame:
        chain = self.version_chain(name)
        if not chain:
            raise FileNotFoundError(f"no published version of table {name!r} under {self.root}")
        # Each version may have folders of its own per month, so each is read by itself.
        parts = [self.spark.read.parquet(self.version_path(name, v)).where(current) for v, current in chain]
        return reduce(DataFrame.unionByName, parts)

    def _mark(self, path: str, marker: str, content: str = "") -> None:
        fs, target = _fs(self.spark, f"{path}/{marker}")
        stream = fs.create(target, True)
        stream.write(bytearray(content.encode()))
        stream.close()

    def point_name(self, name: str) -> None:
        """Let the table's name in the database, if there is one, follow its current version.

        Every write ends with this. A job that finds nothing to write calls it too, in case
        an earlier run stopped just before.
        """
        if self.database:
            parts = [f"SELECT * FROM parquet.`{self.version_path(name, v)}` WHERE {current}" for v, current in self.version_chain(name)]
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.database}.{name} AS {' UNION ALL '.join(parts)}")

    def _next_version(self, name: str) -> int:
        versions = self._list_versions(name)
        return (versions[-1][0] + 1) if versions else 1

    def _write(self, name: str, df: DataFrame, required: list[str] | None, partition_by: list[str] | None) -> tuple[int, int]:
        """Write the next version without publishing it, and return its number and its rows.

        Rows and NULLs are counted while they are written; NULLs in required columns raise a TableCheckError.
        """
        version = self._next_version(name)
        written = Observation()
        nulls = [F.count_if(F.col(c).isNull()).alias(f"null {c}") for c in required or []]
        observed = df.observe(written, F.count(F.lit(1)).alias("rows"), *nulls)
        observed.write.mode("errorifexists").partitionBy(*partition_by or []).parquet(self.version_path(name, version))
        found = {c: written.get[f"null {c}"] for c in required or [] if written.get[f"null {c}"]}
        if found:
            raise TableCheckError(f"{name}: NULL in required column(s) {found}; not published")
        return version, written.get["rows"]

    def _publish(self, name: str, version: int, marker: str | None = None, content: str = "") -> int:
        path = self.version_path(name, version)
        if marker:
            self._mark(path, marker, content)
        self._mark(path, PUBLISHED_MARKER)
        self.point_name(name)
        return version

    def publish(
        self,
        name: str,
        df: DataFrame,
        key: list[str] | None = None,
        required: list[str] | None = None,
        partition_by: list[str] | None = None,
    ) -> int:
        """Publish ``df`` as the next full version of ``name`` if its checks pass, and return its number of rows.

        ``partition_by`` writes one folder per value (for example per order
        month), so readers filtering on it read only the matching folders.
        """
        version, rows = self._write(name, df, required, partition_by)
        check_unique(name, self.spark.read.parquet(self.version_path(name, version)), key)
        self._publish(name, version)
        return rows

    def append(
        self,
        name: str,
        rows: DataFrame,
        key: list[str] | None = None,
        required: list[str] | None = None,
        partition_by: list[str] | None = None,
    ) -> int:
        """Publish ``rows`` as an append version of ``name``, and return their number; only the new rows are written.

        The batch must not repeat a key, hold a NULL required value, or hold a
        key already stored (checked with a semi-join on the key columns).
        ``partition_by`` must be that of the table.
        """
        current = self.read(name)
        version, appended = self._write(name, rows.select(*current.columns), required, partition_by)
        written = self.spark.read.parquet(self.version_path(name, version))
        check_unique(name, written, key)
        if key and written.select(*key).join(current.select(*key), key, "left_semi").limit(1).count():
            raise TableCheckError(f"{name}: the batch holds key values already stored; not published")
        self._publish(name, version, APPEND_MARKER)
        return appended

    def replace_partitions(
        self, name: str, rows: DataFrame, column: str, values: list[str | None], required: list[str] | None = None
    ) -> int:
        """Publish ``rows`` in the place of the partitions with the given texts in ``column``, and return their number.

        Nothing of the other partitions is read or written.  ``name`` must be
        partitioned by ``column``, and each row must belong to one of ``values``.
        """
        current = self.read(name)
        version, written = self._write(name, rows.select(*current.columns), required, [column])
        if not self.spark.read.parquet(self.version_path(name, version)).where(f"NOT {only(column, values)}").isEmpty():
            raise TableCheckError(f"{name}: rows outside the replaced partitions; not published")
        self._publish(name, version, REPLACED_MARKER, json.dumps([column, values]))
        return written

    def merge(self, name: str, rows: DataFrame, key: str, required: list[str] | None = None) -> int:
        """Publish ``rows`` in the place of the stored rows with the same ``key``, and return the number of rows written.

        Only ``rows``, which must not repeat a key, and those of the merges just before are
        written.  Each reader looks up their keys, so this suits batches that are small
        beside the table.
        """
        latest = self.current_version(name)
        stored = self.spark.read.parquet(self.version_path(name, latest))
        rows = rows.select(*stored.columns)
        if self._marker(name, latest, MERGED_MARKER) == key:
            rows = rows.unionByName(stored.join(rows.select(key), key, "left_anti"))
        version, written = self._write(name, rows, required, None)
        self._publish(name, version, MERGED_MARKER, key)
        return written
