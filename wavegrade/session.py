"""SparkSession setup and the shared directory for intermediate results."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SHARED_DIR_CONF_KEY = "spark.checkpoint.dir"
_LISTING_PARALLELISM_CONF_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_listing = threading.Lock()
_configuring = threading.RLock()

# A sample takes about 7 bytes in Parquet, 25 in a shuffle and 180 in a sort, so each task gets about a million samples.
SPLIT_BYTES = 8 << 20
_TASK_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": SPLIT_BYTES,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * SPLIT_BYTES,
    # Pack as many small files into a task as Spark's defaults do.
    "spark.sql.files.openCostInBytes": SPLIT_BYTES // 32,
}

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Multi-step jobs generate more classes than the default cache size of 100, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "wavegrade",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_DIR_CONF_KEY} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="wavegrade-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that it survives executor loss.

    Use this for results read by several branches of a plan, which would otherwise each rescan the samples.
    """
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the block; lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session. Values that already match are neither set nor restored."""
    with _configuring:
        previous_conf = {key: spark.conf.get(key, None) for key in settings}
        previous_conf = {
            key: value
            for key, value in previous_conf.items()
            if value != str(settings[key])
        }
        for key in previous_conf:
            spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        with _configuring:
            for key, value in previous_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Cap scan and shuffle partition sizes within the block, keeping any smaller session settings.

    Use this for steps that hold all of a task's rows in memory, such as sorts. Spark's defaults would give each task
    one core's share of the input, up to 18 million samples. Parquet row groups are never split.
    """
    with ExitStack() as stack:
        with _configuring:
            overrides = {
                key: limit
                for key, limit in _TASK_SIZE_SETTINGS.items()
                if _parse_byte_size(spark.conf.get(key)) > limit
            }
            stack.enter_context(configured(spark, overrides))
        yield


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with ``schema``, avoiding the Python tasks that ``createDataFrame`` would launch."""
    return spark.range(0).select(
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def read_partition_dirs(
    spark: SparkSession, root: str, partition_dirs: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the Parquet files in ``partition_dirs`` under ``root``, deriving partition columns from their paths.

    Listing is capped at one task per core, because launching a task per directory takes longer than the listing itself.
    """
    with _listing:
        previous_parallelism = spark.conf.get(_LISTING_PARALLELISM_CONF_KEY)
        spark.conf.set(
            _LISTING_PARALLELISM_CONF_KEY,
            min(int(previous_parallelism), spark.sparkContext.defaultParallelism),
        )
        try:
            return (
                spark.read.schema(schema)
                .option("basePath", root)
                .parquet(*(f"{root}/{name}" for name in partition_dirs))
            )
        finally:
            spark.conf.set(_LISTING_PARALLELISM_CONF_KEY, previous_parallelism)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for steps that fan out rows and must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
