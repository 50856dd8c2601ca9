"""Saved-model locations keyed by what the model was trained on.

Training jobs save their models in a folder named after a fingerprint of the
training inputs (names, sizes and modification times of all their files) and
settings. Scoring jobs that find a complete model there load it rather than
training again; a changed input or setting gives a new folder, so a stale model
is never reused. Models stay in one place from one application to the next.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from kiln.session import CHECKPOINT_KEY, shared_root

DONE = "_MODEL_COMPLETE"
MODELS_KEY = "spark.kiln.models.dir"


def models_root(spark: SparkSession) -> str:
    """The folder named by ``spark.kiln.models.dir``, else ``models`` under ``spark.checkpoint.dir`` as the cluster sets it.

    Spark adds a new folder to its checkpoint folder for every application;
    models lie beside those. A session with neither setting keeps them in its own work folder.
    """
    named = spark.conf.get(MODELS_KEY, "") or spark.sparkContext.getConf().get(MODELS_KEY, "")
    shared = spark.sparkContext.getConf().get(CHECKPOINT_KEY, "")
    return named or f"{(shared or shared_root(spark)).rstrip('/')}/models"


def _identity(spark: SparkSession, path: str) -> list:
    """Every file below the path, on whichever file system it is."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not system.exists(folder):
        return [path]
    found, files = system.listFiles(folder, True), []
    while found.hasNext():
        f = found.next()
        files.append([f.getPath().toString(), f.getLen(), f.getModificationTime()])
    return sorted(files)


def model_folder(spark: SparkSession, name: str, inputs: list[str], settings: dict) -> str:
    """The folder for a model of ``name`` trained on ``inputs`` with ``settings``."""
    key = json.dumps([name, [_identity(spark, p) for p in inputs], settings], sort_keys=True, default=str)
    return f"{models_root(spark)}/{name}-{hashlib.sha1(key.encode()).hexdigest()[:16]}"


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a model folder holds a finished save."""
    try:
        return spark.read.text(f"{path}/{DONE}").limit(1).count() == 1
    except AnalysisException:
        return False


def mark_complete(spark: SparkSession, path: str) -> None:
    """Marks a model folder as fully written (a one-line text dataset, any file system)."""
    spark.createDataFrame([("ok",)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/{DONE}")
