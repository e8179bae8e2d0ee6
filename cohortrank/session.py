"""Session-level helpers: the shared work folder, run folders and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting points at storage every executor can reach.  Only when
    it is unset in a local session is a fresh temporary folder taken and set; on a
    cluster that raises, as executors do not see each other's temporary folders.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="cohortrank-")
        sc.setCheckpointDir(root)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the work root for one run of a job."""
    return f"{work_root(spark)}/cohortrank/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any storage Spark can reach."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` to the reliable checkpoint folder and drop its lineage.

    Used where a result is read more than once and must be identical each time (for
    example partition ids after a range repartition), or where an iterative plan
    would otherwise grow without bound.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the work root and read back.

    Cuts lineage like :func:`cut_lineage`, and size estimates too, which a checkpoint keeps and
    which a loop of joins multiplies until planning takes longer than the work.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def ship_with_tasks(*modules) -> None:
    """Serialise the given modules' functions by value into Python tasks.

    Executors then run the code without the package being installed on them.
    """
    from pyspark import cloudpickle

    for m in modules:
        try:
            cloudpickle.register_pickle_by_value(m)
        except ValueError:
            pass
