"""Start a Spark session and make this package importable on its executors."""

import threading
import zipfile
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ARCHIVE_NAME = "millrace.zip"
_SHIP_LOCK = threading.Lock()


def start_session(
    app_name: str = "millrace", master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run on any other session."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application. Called by operators that run Python in tasks."""
    with _SHIP_LOCK:
        if any(
            uri.endswith(f"/{_ARCHIVE_NAME}") for uri in spark.sparkContext.listFiles
        ):
            return
        package_dir = Path(__file__).parent
        if not package_dir.is_dir():
            # Imported from an archive passed to --py-files, which the executors already have.
            return
        # Spark serves added files to executors from the driver and cleans up this directory when the application ends.
        archive_path = Path(SparkFiles.getRootDirectory(), "outgoing", _ARCHIVE_NAME)
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        spark.sparkContext.addPyFile(str(archive_path))
