"""Storing tables as Parquet in a shared folder, and publishing them safely.

Spark cannot overwrite a table it is reading, and a job that fails half way
must not leave a mix of old and new tables behind.  Jobs therefore write
every changed table to a fresh version folder and *publish* the version only
after all writes have succeeded; readers always see the newest published
version.  Old versions are never deleted by the jobs.

Job folders live under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), which every executor can reach.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return folder.rstrip("/")


def new_job_folder(spark: SparkSession, job: str) -> str:
    """A fresh, never-used folder for one run of ``job``."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_folder(spark)}/fleet_analytics/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to a new Parquet folder; fails if the folder exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


# Concurrent table writes per job.
WRITE_THREADS = 4


class TableStore:
    """A folder of versioned table sets with an atomic publish step.

    Layout: ``<root>/versions/<version>/<table>`` for the data and
    ``<root>/published/<version>`` for the publish markers.  Version names
    sort by creation time.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def new_version(self) -> str:
        seconds, nanos = divmod(time.time_ns(), 10**9)
        return time.strftime("%Y%m%dT%H%M%S", time.gmtime(seconds)) + f"-{nanos:09d}-{uuid.uuid4().hex[:8]}"

    def table_path(self, version: str, table: str) -> str:
        return f"{self.root}/versions/{version}/{table}"

    def write(self, version: str, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        path = self.table_path(version, table)
        write_parquet(df, path, partition_by)
        return path

    def write_all(
        self, version: str, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None
    ) -> dict[str, str]:
        """Write several independent tables to ``version`` at once.

        Each write is its own Spark job, submitted from its own thread, so
        the scheduler overlaps small tables instead of running them one after
        another.  Any failure is raised after all writes have finished, and
        the version stays unpublished.
        """
        parts = partition_by or {}
        with ThreadPoolExecutor(max_workers=min(WRITE_THREADS, max(len(tables), 1))) as pool:
            futures = {name: pool.submit(self.write, version, name, df, parts.get(name)) for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}

    def publish(self, version: str, tables: list[str]) -> None:
        """Mark a fully written version as the current one."""
        marker = self.spark.createDataFrame([(version, ",".join(tables))], "version string, tables string")
        marker.coalesce(1).write.mode("errorifexists").json(f"{self.root}/published/{version}")

    def published_versions(self) -> list[tuple[str, list[str]]]:
        """Published versions, oldest first (a few bytes per version)."""
        try:
            rows = self.spark.read.schema("version string, tables string").json(f"{self.root}/published/*").collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return sorted((r.version, r.tables.split(",")) for r in rows)

    def current_path(self, table: str) -> str | None:
        """Path of the newest published copy of ``table``, if any."""
        for version, tables in reversed(self.published_versions()):
            if table in tables:
                return self.table_path(version, table)
        return None

    def read_version(self, version: str, table: str, schema=None) -> DataFrame:
        """Read ``table`` from a version this job has just written and published."""
        return read_parquet(self.spark, self.table_path(version, table), schema)

    def read(self, table: str, schema=None) -> DataFrame | None:
        path = self.current_path(table)
        return None if path is None else read_parquet(self.spark, path, schema)

    def superseded_paths(self) -> list[str]:
        """Folders of published tables that a newer published version replaces.

        Jobs never delete; this lists what an operator may remove once no
        reader uses it.  It removes nothing itself.
        """
        newest: dict[str, str] = {}
        written: list[tuple[str, str]] = []
        for version, tables in self.published_versions():
            for table in tables:
                written.append((version, table))
                newest[table] = version
        return [self.table_path(v, t) for v, t in written if newest[t] != v]

    def save(self, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> str:
        """Write every table to a new version, then publish it as a whole."""
        version = self.new_version()
        self.write_all(version, tables, partition_by)
        self.publish(version, list(tables))
        return version
