"""Session settings and the shared scratch area used for lineage cuts and job output.

Every job that must materialize an intermediate result (surrogate key numbering, merged
upserts, streaming state) writes it under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so a lost executor never
takes a needed intermediate with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are written for: AQE re-plans joins at runtime (it turns a shuffle
#: join into a broadcast join only after measuring the smaller side, and splits skewed
#: partitions such as the hot customer's), session time is UTC, and timestamps without
#: time zone stay wall-clock values.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "starhouse",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local
    session without one gets a fresh private folder; a cluster session without one is an
    error, because a machine-local folder would not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return _strip_uuid_suffix(current, spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="starhouse-ckpt-")
    sc.setCheckpointDir(configured)
    return configured


def _strip_uuid_suffix(path: str, spark: SparkSession) -> str:
    # SparkContext appends a random subfolder to the configured checkpoint folder; output
    # of jobs goes next to it, under the configured root.
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return path.rsplit("/", 1)[0]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    scratch_root(spark)


_RUN_FOLDERS: list[str] = []


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared scratch root for one job run. The folder is
    remembered so that ``remove_run_folders`` can delete what this process made."""
    root = scratch_root(spark).rstrip("/")
    path = f"{root}/starhouse-runs/{label}-{uuid.uuid4().hex[:12]}"
    _RUN_FOLDERS.append(path)
    return path


def remove_run_folders(spark: SparkSession) -> int:
    """Delete the run folders this process created with ``new_run_folder`` (and nothing
    else); returns how many existed."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _RUN_FOLDERS:
        hpath = jvm.org.apache.hadoop.fs.Path(_RUN_FOLDERS.pop())
        fs = hpath.getFileSystem(conf)
        if fs.exists(hpath):
            fs.delete(hpath, True)
            removed += 1
    return removed


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return it with a short lineage.

    Used where later steps must see exactly the same rows twice (numbering) or where a job
    overwrites the files it read from.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for code that works on local paths (tests, pyarrow)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the session's file system (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct subfolders of ``path`` (file system metadata only)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def has_partitions(spark: SparkSession, path: str) -> bool:
    """Whether a partitioned dataset at ``path`` holds at least one partition folder."""
    return any("=" in name for name in list_subfolders(spark, path))


#: Range partitions get about this many bytes of (compressed) input each, so that a task can sort them in memory.
TARGET_PARTITION_BYTES = 64 * 1024 * 1024


_UNKNOWN_SIZE = 1 << 60


_SCAN_NODES = ("LogicalRelation", "DataSourceV2Relation", "HiveTableRelation")


def _leaves(plan) -> list:
    """What a logical plan reads; cached data counts as what it was made from."""
    found, leaves = [], plan.collectLeaves()
    for i in range(leaves.size()):
        leaf = leaves.apply(i)
        found += _leaves(leaf.cacheBuilder().logicalPlan()) if leaf.getClass().getSimpleName() == "InMemoryRelation" else [leaf]
    return found


def input_bytes(df: DataFrame) -> int:
    """The summed size of the files or tables the plan scans, from the optimizer's
    statistics, so no job runs. Checkpointed data and local rows count as 0: their
    statistics are carried over from the plan that produced them, and without cost-based
    statistics Spark estimates a join as the product of its inputs."""
    scans = [leaf for leaf in _leaves(df._jdf.queryExecution().optimizedPlan()) if leaf.getClass().getSimpleName() in _SCAN_NODES]
    sizes = [int(str(leaf.stats().sizeInBytes())) for leaf in scans]
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def target_partitions(df: DataFrame, bytes_per_partition: int = TARGET_PARTITION_BYTES, least: int | None = None) -> int:
    """A partition count for a repartition of ``df``: the size of its inputs divided by
    ``bytes_per_partition``, at least ``least`` (``spark.sql.shuffle.partitions`` if not given) and
    the number of partitions of any checkpointed input, whose size isn't known."""
    floor = least or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    stored = [leaf.rdd().getNumPartitions() for leaf in _leaves(df._jdf.queryExecution().optimizedPlan()) if leaf.getClass().getSimpleName() == "LogicalRDD"]
    return max(floor, -(-input_bytes(df) // bytes_per_partition), *stored)


#: Tasks that keep a row per key in memory get about this many bytes of (compressed) input each.
SPREAD_BYTES = 4 * 1024 * 1024


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` into partitions whose number grows with the files it is made from, so that
    what one task reads and keeps in memory doesn't. Groups, windows and joins on these keys need no
    further shuffle. No key should have a large share of the rows."""
    return df.repartition(target_partitions(df, SPREAD_BYTES, df.sparkSession.sparkContext.defaultParallelism), *keys)
