"""What every operator here needs from the cluster: the package on the executors, and stored tables."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import DataFrame, SparkSession

import lakemart
from lakemart.sources.workspace import new_run_folder

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Give the executors' Python workers this package, once per application.

    Spark distributes the archive itself, so nothing has to be installed on the
    executors and a replaced executor fetches it again.
    """
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    root = os.path.dirname(os.path.abspath(lakemart.__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="lakemart-code-"), "lakemart.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as out:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(root)))
    spark.sparkContext.addPyFile(archive)
    _shipped.add(app)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a fresh folder of the shared checkpoint location and read it back.

    Later steps then start from files that outlive any executor.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
