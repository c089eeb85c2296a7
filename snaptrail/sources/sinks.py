"""Tables written by the jobs, as versioned folders of Parquet files.

A table lives in one folder and each write adds a new version folder
``v=000001-1``, ``v=000002-1`` ... (version, attempt) next to the earlier
ones; Spark's ``_SUCCESS`` marker tells a finished attempt from one a failed
run left behind, which is simply ignored, and a retried version gets the next
attempt number.  Readers take the newest finished version.  A version number
can be chosen by the writer, e.g. a streaming batch id: writing a version that
is already finished returns it unchanged, which makes replayed batches
harmless.  An append table reads the union of all its finished versions.  Nothing already
written is ever deleted or overwritten, so a rerun or a merge that fails
halfway leaves the table as it was, and writing the same content again leaves
its content unchanged.

Tables go under the folder named by ``snaptrail.output.dir``, or else a
``snaptrail-tables`` folder inside the cluster's shared checkpoint folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "snaptrail.output.dir"
_VERSION = re.compile(r"^v=(\d{6,})-(\d+)$")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder."""
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir or snaptrail.output.dir")
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    return configured.rstrip("/") if configured else f"{shared_dir(spark)}/snaptrail-tables"


def _files_state(spark: SparkSession, path: str) -> str:
    """Names, sizes and modification times of the files at ``path``, as one text; empty if there are none."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return ""
    files = [s for s in fs.listStatus(root) if not s.isDirectory()]
    return "|".join(sorted(f"{s.getPath().getName()}:{s.getLen()}:{s.getModificationTime()}" for s in files))


def dataset_dir(spark: SparkSession, source_folder: str, job: str, base: str = "flight_snapshots") -> str:
    """Folder of the tables one job derives from one state of a source folder.

    The folder's name depends on the files of the ``base`` table, so tables
    built up from a log are started anew when the log itself has changed.
    """
    source = source_folder.rstrip("/")
    tag = re.sub(r"[^A-Za-z0-9_.-]", "_", source.rsplit("/", 1)[-1]) or "root"
    state = _files_state(spark, f"{source}/{base}.parquet")
    digest = hashlib.sha1(f"{source}\n{state}".encode("utf-8")).hexdigest()[:10]
    return f"{output_root(spark)}/{tag}-{digest}/{job}"


class VersionedTable:
    """A folder of numbered, immutable Parquet versions."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._hpath = jvm.org.apache.hadoop.fs.Path
        self._jpath = self._hpath(self.path)
        self._fs = self._jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _attempts(self) -> dict[int, list[tuple[int, bool]]]:
        found: dict[int, list[tuple[int, bool]]] = {}
        if not self._fs.exists(self._jpath):
            return found
        for status in self._fs.listStatus(self._jpath):
            m = _VERSION.match(status.getPath().getName())
            if m and status.isDirectory():
                done = self._fs.exists(self._hpath(status.getPath(), "_SUCCESS"))
                found.setdefault(int(m.group(1)), []).append((int(m.group(2)), bool(done)))
        return found

    def _finished(self) -> dict[int, str]:
        out = {}
        for version, attempts in self._attempts().items():
            done = sorted(a for a, ok in attempts if ok)
            if done:
                out[version] = self._dir(version, done[0])
        return out

    def _dir(self, version: int, attempt: int) -> str:
        return f"{self.path}/v={version:06d}-{attempt}"

    def finished_versions(self) -> list[int]:
        return sorted(self._finished())

    def current_version(self) -> int | None:
        finished = self._finished()
        return max(finished) if finished else None

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self, before: int | None = None) -> DataFrame:
        """The newest finished version, or the newest one below ``before``."""
        finished = {v: p for v, p in self._finished().items() if before is None or v < before}
        if not finished:
            raise FileNotFoundError(f"table {self.path} has no finished version")
        return self.spark.read.parquet(finished[max(finished)])

    def read_all(self, schema=None) -> DataFrame:
        """Union of every finished version, for tables that grow by appended parts."""
        paths = [p for _, p in sorted(self._finished().items())]
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {self.path} has no finished version")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*paths)

    def read_between(self, after: int | None = None, before: int | None = None) -> DataFrame | None:
        """Union of the finished versions ``v`` with ``after < v < before``, or None when there are none."""
        paths = [
            p
            for v, p in sorted(self._finished().items())
            if (after is None or v > after) and (before is None or v < before)
        ]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as ``version`` (default: the next one) and return it read back.

        If ``version`` is already finished, nothing is written and the stored
        rows are returned.
        """
        attempts = self._attempts()
        if version is None:
            version = (max(attempts) + 1) if attempts else 1
        finished = self._finished()
        if version in finished:
            return self.spark.read.parquet(finished[version])
        attempt = max((a for a, _ in attempts.get(version, [])), default=0) + 1
        target = self._dir(version, attempt)
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)


def write_table(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    """Write ``df`` as a new version of the table at ``path`` and return the stored rows."""
    return VersionedTable(spark, path).write(df)
