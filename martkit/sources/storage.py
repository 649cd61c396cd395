"""Where jobs write, and publishing several tables as one all-or-nothing run.

A job writes every output of a run into a fresh run folder and writes a
completion marker last.  Readers only accept runs that carry the marker, so
a job stopped halfway leaves nothing a reader would pick up, and a rerun of
the same run id overwrites the partial folder and completes it.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

MARKER = "_published"
CURRENT = "current"
MARKER_SCHEMA = "run string, tables string"


def read_markers(spark: SparkSession, pattern: str) -> DataFrame:
    """Completion markers under ``pattern``; the fixed schema spares a schema-inference job."""
    return spark.read.schema(MARKER_SCHEMA).json(pattern)


def work_root(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names, used for every job's output.

    It is the same folder in every session, so a later session finds earlier runs
    and resumes streams.  (Spark's own checkpoints go to a folder of each session
    below it.)  On a cluster the setting is required; only a local session without
    one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="martkit-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    base = f"{work_root(spark)}/{job}"
    return f"{base}/run={_safe(run_id)}" if run_id is not None else base


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the work folder and read back.

    This cuts the lineage, so a lost executor costs only the tasks it was running,
    and a result that several later steps read is computed once.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/steps/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def input_files(spark: SparkSession, paths: Sequence[str]) -> tuple[str, int]:
    """A digest of path, size and change time of every file under ``paths``, and their total bytes.

    Runs are named after the digest: changed input gets a new run, unchanged
    input finds the one it has.  Files are listed, not read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
             .select("path", "modificationTime", "length"))
    found = files.agg(
        F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0)),
        F.sum(F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)"))).first()
    return hashlib.md5(repr((found[0], found[2])).encode()).hexdigest()[:16], found[1]


def _safe(text: str) -> str:
    return re.sub(r"[^0-9A-Za-z_.-]", "_", str(text))


def is_published(spark: SparkSession, folder: str) -> bool:
    try:
        return read_markers(spark, f"{folder}/{MARKER}").count() > 0
    except AnalysisException:
        return False


def mark_published(spark: SparkSession, folder: str, tables: list[str]) -> None:
    spark.createDataFrame([(folder, ",".join(tables))], MARKER_SCHEMA) \
        .coalesce(1).write.mode("overwrite").json(f"{folder}/{MARKER}")


def make_current(spark: SparkSession, job: str, folder: str) -> None:
    """Name a complete run as the one that readers of ``job`` should use.

    Choices are added, never overwritten, so there is a current run at any time.
    """
    if current_run(spark, job) != folder:
        chosen = spark.createDataFrame([(folder,)], "run string").withColumn("chosen_at", F.current_timestamp())
        chosen.coalesce(1).write.mode("append").parquet(f"{job_folder(spark, job)}/{CURRENT}")


def current_run(spark: SparkSession, job: str) -> str | None:
    """The folder of the run that was last made current, None before the first."""
    try:
        choices = spark.read.schema("run string, chosen_at timestamp").parquet(f"{job_folder(spark, job)}/{CURRENT}")
        return choices.agg(F.max_by("run", "chosen_at")).first()[0]
    except AnalysisException:
        return None


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", **options: str) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    for k, v in options.items():
        w = w.option(k, v)
    w.format(fmt).save(path)


def publish_run(spark: SparkSession, folder: str,
                tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
                partition_by: Mapping[str, list[str]] | None = None,
                check: Callable[[dict[str, str]], None] | None = None,
                waves: Sequence[Sequence[str]] | None = None,
                formats: Mapping[str, tuple[str, Mapping[str, str]]] | None = None
                ) -> dict[str, str]:
    """Write every table under ``folder`` and then the marker; return table paths.

    ``tables`` values may be callables so that a table can be built from
    tables written earlier in the same run.  ``waves`` groups the tables
    into steps run in order; the tables of one step do not read each other
    and are written as concurrent Spark jobs, so small tables share the
    cluster instead of queueing.  Without ``waves`` every table is its own
    step, in the order given.  ``formats`` maps a table to a file format and
    writer options (Parquet otherwise).  ``check`` runs after all writes and before the
    marker; raising there leaves the run unpublished.  A folder that already
    carries the marker is returned as it is.
    """
    paths = {name: f"{folder}/{name}" for name in tables}
    steps = [list(w) for w in waves] if waves is not None else [[name] for name in tables]
    named = [name for step in steps for name in step]
    if sorted(named) != sorted(tables):
        raise ValueError("waves must name every table exactly once")
    if is_published(spark, folder):
        return paths
    partition_by = partition_by or {}
    for step in steps:
        frames = {name: tables[name]() if callable(tables[name]) else tables[name]
                  for name in step}
        _write_all(frames, paths, partition_by, formats or {})
    if check is not None:
        check(paths)
    mark_published(spark, folder, list(paths))
    return paths


def _write_all(frames: Mapping[str, DataFrame], paths: Mapping[str, str],
               partition_by: Mapping[str, list[str]],
               formats: Mapping[str, tuple[str, Mapping[str, str]]]) -> None:
    """Write the frames as concurrent jobs; re-raise the first failure after all finish."""
    def save(name: str, frame: DataFrame) -> None:
        fmt, options = formats.get(name, ("parquet", {}))
        write_table(frame, paths[name], partition_by.get(name), fmt, **options)

    if len(frames) == 1:
        save(*next(iter(frames.items())))
        return
    errors: list[BaseException] = []

    def write(name: str, frame: DataFrame) -> None:
        try:
            save(name, frame)
        except BaseException as exc:
            errors.append(exc)

    threads = [InheritableThread(target=write, args=(name, frame))
               for name, frame in frames.items()]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    if errors:
        raise errors[0]


def read_published(spark: SparkSession, folder: str, name: str,
                   schema: StructType | None = None) -> DataFrame:
    """One table of a complete run; ``schema`` is needed where the table may have no rows and
    is partitioned, since it then has no file to take the columns from."""
    if not is_published(spark, folder):
        raise FileNotFoundError(f"no complete run in {folder}")
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{folder}/{name}")
