"""SparkSession setup and helpers for running jobs."""

import pickle
import threading
import zipfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import Any

from pyspark import Broadcast, SparkFiles, inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8
MAX_MODEL_BYTES_KEY = "spark.riskframe.maxModelBytes"
DEFAULT_MAX_MODEL_BYTES = 1 << 30

_ship_package_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def build_session(
    app_name: str = "riskframe", master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's default settings. Cluster sizing is left to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name).config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, jobs: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent jobs in a thread pool and return their results in submission order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]


def check_model_size(spark: SparkSession, n_bytes: int) -> None:
    """Raise ``MemoryError`` if the model size exceeds the broadcast limit, ``spark.riskframe.maxModelBytes``."""
    limit = int(spark.conf.get(MAX_MODEL_BYTES_KEY, str(DEFAULT_MAX_MODEL_BYTES)))
    if n_bytes > limit:
        raise MemoryError(
            f"the model takes {n_bytes:,} bytes; choose a smaller one or raise {MAX_MODEL_BYTES_KEY}={limit}"
        )


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model after checking its pickled size and shipping this package to the executors."""
    check_model_size(spark, len(pickle.dumps(model)))
    ship_package(spark)
    return spark.sparkContext.broadcast(model)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _ship_package_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        # Spark serves files in this directory to executors, including replacements, for the application's lifetime.
        archive_path = Path(
            SparkFiles.getRootDirectory(), "riskframe-build", "riskframe-modules.zip"
        )
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as archive:
            _add_modules(archive, resources.files(__package__), __package__)
        sc.addPyFile(str(archive_path))
        _shipped_app_ids.add(sc.applicationId)


def _add_modules(
    archive: zipfile.ZipFile, package_dir: Traversable, prefix: str
) -> None:
    for entry in package_dir.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
