"""Make this package importable in Spark's Python workers."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import lakemart

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to the executors, once per application.

    Functions that run in tasks are found there by import, whatever the folder
    or the path the application was started with. Spark copies the archive
    itself, so it need not lie in a shared folder.
    """
    application = spark.sparkContext.applicationId
    if application in _shipped:
        return
    package = os.path.dirname(os.path.abspath(lakemart.__file__))
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="lakemart-"), "lakemart"),
        "zip", root_dir=os.path.dirname(package), base_dir="lakemart")
    spark.sparkContext.addPyFile(archive)
    _shipped.add(application)
