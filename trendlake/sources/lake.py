"""Reading the landed tables and storing the layered tables.

Input tables are Parquet datasets named ``<root>/<name>.parquet``. Written tables live in a
``Lake``: one directory per layer (bronze, silver, gold, ...) and one Parquet dataset per
table. Snapshots are replaced whole; the decision log and metric tables only grow.

The lake root is always passed in by the caller. ``shared_dir`` finds the shared folder a
cluster names for checkpoints, for jobs that need a scratch location of their own.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_FEEDS = (
    "trend_signals_raw",
    "inventory_raw",
    "sales_history_raw",
    "climate_raw",
    "social_listening_raw",
)
STORED_TABLES = RAW_FEEDS + ("decisions", "agent_requests", "task_events", "artifacts")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table by name, with its stored schema, unchanged."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, or the SQL warehouse."""
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the context a reliable checkpoint directory when the cluster named none."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/trendlake-checkpoints")


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder, for one job run."""
    return f"{shared_dir(spark)}/trendlake-work/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut a frame's lineage with a reliable checkpoint, so it no longer reads its inputs."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class Lake:
    """Layered Parquet tables under one root: ``<root>/<layer>/<table>``.

    A snapshot table is a set of immutable versions, ``<table>/v<N>-<id>``, and an
    append-only version log, ``<table>/_log``. Replacing a table writes a new version and then
    logs it, so readers see either the old or the new snapshot, never a partial one, and no
    file is ever deleted. Append-only tables (the decision log, metrics) are plain Parquet
    datasets that only gain files.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _log(self, layer: str, name: str) -> str:
        return f"{self.path(layer, name)}/_log"

    def _versions(self, layer: str, name: str) -> DataFrame | None:
        path = self._log(layer, name)
        if not path_exists(self.spark, path):
            return None
        # With a stated schema a log without entries reads as empty, and a damaged one fails.
        return self.spark.read.schema("version bigint, path string, committed_at timestamp").parquet(path)

    def current_path(self, layer: str, name: str) -> str | None:
        """Path of the newest committed version of a snapshot table, or None."""
        log = self._versions(layer, name)
        if log is None:
            return None
        row = log.orderBy(F.col("version").desc()).select("path").first()
        return row["path"] if row else None

    def read(self, layer: str, name: str) -> DataFrame:
        current = self.current_path(layer, name)
        return self.spark.read.parquet(current or self.path(layer, name))

    def schema(self, layer: str, name: str) -> T.StructType | None:
        if self.current_path(layer, name) is None and not path_exists(self.spark, self.path(layer, name)):
            return None
        try:
            return self.read(layer, name).schema
        except AnalysisException:
            return None

    def exists(self, layer: str, name: str) -> bool:
        return self.schema(layer, name) is not None

    def _reads_target(self, df: DataFrame, layer: str, name: str) -> bool:
        target = _strip_scheme(self.path(layer, name)).rstrip("/") + "/"
        return any(_strip_scheme(f).startswith(target) for f in _input_files(df))

    def _commit(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
        log = self._versions(layer, name)
        latest = log.agg(F.max("version")).first()[0] if log is not None else None
        version = (latest or 0) + 1
        path = f"{self.path(layer, name)}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        entry = self.spark.createDataFrame([(version, path)], "version bigint, path string")
        entry.withColumn("committed_at", F.current_timestamp()).write.mode("append").parquet(
            self._log(layer, name)
        )
        return self.spark.read.parquet(path)

    def overwrite(
        self,
        df: DataFrame,
        layer: str,
        name: str,
        partition_by: list[str] | None = None,
        merge_schema: bool = False,
    ) -> DataFrame:
        """Replace a table with a frame and return the stored table.

        With ``merge_schema`` the old columns stay (NULL where the new frame lacks them) and
        new columns follow them. The new snapshot is written beside the old one, so a frame
        that reads the table it replaces is safe.
        """
        if merge_schema:
            old = self.schema(layer, name)
            if old is not None:
                df = widen(df, old)
        return self._commit(df, layer, name, partition_by)

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Add rows to an append-only table, creating it when absent; rows are never rewritten."""
        if self._reads_target(df, layer, name):
            df = materialize(df)
        df.write.mode("append").parquet(self.path(layer, name))
        return self.spark.read.parquet(self.path(layer, name))

    def create_if_absent(self, layer: str, name: str, schema: T.StructType) -> DataFrame:
        """Create an empty append-only table with a fixed schema unless one exists."""
        if not self.exists(layer, name):
            self.spark.createDataFrame([], schema).write.mode("append").parquet(self.path(layer, name))
        return self.read(layer, name)

    def insert_overwrite_typed(
        self, df: DataFrame, layer: str, name: str, schema: T.StructType
    ) -> DataFrame:
        """Replace a fixed-schema table's rows, filling columns by position.

        The table is created empty when absent. Values are cast to the declared types; a value
        outside a narrowed integer type fails the call before a new version is committed, so
        the old rows stay current.
        """
        if not self.exists(layer, name):
            self._commit(self.spark.createDataFrame([], schema), layer, name)
        if len(df.columns) != len(schema.fields):
            raise ValueError(
                f"{name}: frame has {len(df.columns)} columns, table has {len(schema.fields)}"
            )
        staged = materialize(df.toDF(*[f.name for f in schema.fields]))
        _check_narrowing(staged, schema)
        typed = staged.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        return self._commit(typed, layer, name)


def widen(df: DataFrame, old: T.StructType) -> DataFrame:
    """Old columns first, in their order (NULL when the frame lacks one), then new columns."""
    have = set(df.columns)
    cols = [
        F.col(f.name) if f.name in have else F.lit(None).cast(f.dataType).alias(f.name)
        for f in old.fields
    ]
    old_names = {f.name for f in old.fields}
    cols += [F.col(c) for c in df.columns if c not in old_names]
    return df.select(cols)


_INT_RANGES = {
    T.IntegerType: (-(2**31), 2**31 - 1),
    T.ShortType: (-(2**15), 2**15 - 1),
    T.ByteType: (-(2**7), 2**7 - 1),
}


def _check_narrowing(df: DataFrame, schema: T.StructType) -> None:
    checks = []
    for f in schema.fields:
        bounds = _INT_RANGES.get(type(f.dataType))
        src = df.schema[f.name].dataType
        if bounds and isinstance(src, (T.LongType, T.DecimalType, T.DoubleType, T.FloatType)):
            lo, hi = bounds
            checks.append(F.count_if((F.col(f.name) < lo) | (F.col(f.name) > hi)).alias(f.name))
    if not checks:
        return
    row = df.agg(*checks).first()
    bad = [c for c in row.asDict() if row[c]]
    if bad:
        raise ValueError(f"values out of range for the declared integer type in: {bad}")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, asked of the Hadoop file system rather than by a failing read."""
    jvm = getattr(spark, "_jvm", None)
    if jvm is None:
        return True
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def _input_files(df: DataFrame) -> list[str]:
    try:
        return list(df.inputFiles())
    except AnalysisException:
        return []


def _strip_scheme(path: str) -> str:
    path = path.removeprefix("file://").removeprefix("file:")
    return "/" + path.lstrip("/") if path.startswith("/") else path
