"""What a session needs before its Python workers can run the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

import salesmart
from salesmart.session import checkpoint_dir


def prepare(spark: SparkSession) -> None:
    """Name the checkpoint folder, and let workers import this package from where the driver has it.

    The second matters for local sessions started in another folder. On a cluster the package
    is installed or passed with ``--py-files``, and a path that a worker lacks does no harm.
    """
    checkpoint_dir(spark)
    root = os.path.dirname(os.path.dirname(os.path.abspath(salesmart.__file__)))
    environment = spark.sparkContext.environment
    known = environment.get("PYTHONPATH", "").split(os.pathsep)
    if root not in known:
        environment["PYTHONPATH"] = os.pathsep.join([root, *filter(None, known)])
