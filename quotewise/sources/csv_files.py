"""CSV files with fixed names, through the file system that Spark itself uses."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``, in order; none when it does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in store.listStatus(path)) if store.exists(path) else []


def replace_csv_files(df: DataFrame, name: str, folder: str, options: dict[str, str]) -> list[str]:
    """Write ``df`` as ``folder``/``name``-00000.csv and so on, over the files of its last export.

    Spark writes to a new folder first; then each file is moved to its place in
    one step. Where the last export had more files, the rest keep a header and
    no rows. No other file is touched.
    """
    spark = df.sparkSession
    hadoop, conf = spark._jvm.org.apache.hadoop, spark._jsc.hadoopConfiguration()
    staged = f"{folder}/.{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").options(**options).csv(staged)
    parts = [f"{staged}/{p}" for p in file_names(spark, staged) if p.startswith("part-")]
    old = [n for n in file_names(spark, folder) if re.fullmatch(re.escape(name) + r"-\d{5,}\.csv", n)]
    for k in range(len(old) - len(parts)):
        empty = f"{staged}/empty-{k}"
        df.limit(0).coalesce(1).write.options(**options).csv(empty)
        parts += [f"{empty}/{p}" for p in file_names(spark, empty) if p.startswith("part-")]
    targets = [f"{folder}/{name}-{k:05d}.csv" for k in range(len(parts))]
    overwrite = spark.sparkContext._gateway.new_array(hadoop.fs.Options.Rename, 1)
    overwrite[0] = hadoop.fs.Options.Rename.OVERWRITE
    for part, target in zip(parts, targets):
        source = hadoop.fs.Path(part)
        hadoop.fs.FileContext.getFileContext(source.toUri(), conf).rename(source, hadoop.fs.Path(target), overwrite)
    made_here = hadoop.fs.Path(staged)
    made_here.getFileSystem(conf).delete(made_here, True)
    return targets
