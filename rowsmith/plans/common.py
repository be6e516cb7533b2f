"""Shared plumbing for jobs: a per-run output folder and the one-pass
ingest that writes accepted rows and quarantined lines together."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.session import job_dir

VALID, INVALID, SKIPPED = "valid", "invalid", "skipped"


class JobOutput:
    """Tables written by one run of a job, below the shared folder.

    Each table is written once as Parquet and read back, which both
    publishes it and cuts the lineage behind it: a lost executor recomputes
    from the written files, not from the raw input.
    """

    def __init__(self, spark: SparkSession, job: str, root: str | None = None):
        self.spark = spark
        self.root = root or job_dir(spark, job)
        self.tables: dict[str, str] = {}
        self.schemas: dict = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        path = self.path(name)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self.tables[name] = path
        self.schemas[name] = df.schema
        return self.read(name)

    def once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table ``name`` of an earlier run of this job, or else a new one.

        Each try writes a folder of its own below the table's, so a run that
        was stopped half-way leaves nothing that a later one would read.
        """
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/*/_SUCCESS")
        files = hadoop.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found = sorted(f.getPath().getParent().toString() for f in files.globStatus(hadoop) or [])
        if found:
            self.tables[name] = found[0]
            return self.spark.read.parquet(found[0])
        return self.write(f"{name}/{uuid.uuid4().hex}", build())

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read
        if name in self.schemas:
            # An empty result has no data files to take a schema from.
            reader = reader.schema(self.schemas[name])
        return reader.parquet(self.tables.get(name, self.path(name)))


class Ingested:
    """Accepted rows and quarantine of one raw line table, as written."""

    def __init__(self, out: JobOutput, name: str, key: list[str], value_cols: list[str]):
        self.out, self.name, self.key, self.value_cols = out, name, key, value_cols

    def _all(self) -> DataFrame:
        return self.out.read(self.name)

    @property
    def rows(self) -> DataFrame:
        return self._all().where(F.col("status") == VALID).select(*self.key, *self.value_cols)

    @property
    def quarantine(self) -> DataFrame:
        return self._all().where(F.col("status") == INVALID).select(*self.key, "value")

    @property
    def lines(self) -> DataFrame:
        """Every distinct line with its status (for per-file line counts)."""
        return self._all().select(*self.key, "status")


def ingest(
    out: JobOutput,
    name: str,
    tagged: DataFrame,
    status: "F.Column",
    key: list[str],
    value_cols: list[str],
) -> Ingested:
    """Write accepted rows and rejected lines in one pass over the input.

    ``tagged`` holds the key, the raw ``value`` and the typed columns;
    ``status`` says whether a line is accepted, rejected (quarantined) or
    skipped (blank, comment or header). The table is partitioned by status,
    so readers of either part scan only that part. Raw text is kept only for
    rejected lines.
    """
    rows = tagged.withColumn("status", status).select(
        *key,
        F.when(F.col("status") == INVALID, F.col("value")).alias("value"),
        *value_cols,
        "status",
    )
    out.write(name, rows, partition_by=["status"])
    return Ingested(out, name, key, value_cols)
