"""Spark session setup for the CLI and package distribution to Python workers."""

import io
from functools import cache
from pathlib import Path
from zipfile import ZipFile

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

from curbside.sources.files import HadoopFileSystem
from curbside.sources.scratch import create_scratch_folder

# These settings only reduce runtime, memory and disk usage; they do not affect results.
DEFAULT_SPARK_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "curbside", conf_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one. The master and resource settings come from spark-submit."""
    conf = SparkConf().setAll(
        list({**DEFAULT_SPARK_CONF, **(conf_overrides or {})}.items())
    )
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()
    )


@cache
def ship_library(sc: SparkContext) -> None:
    """Distribute this package to the Python workers, so it only needs to be installed on the submitting machine."""
    package_dir = Path(__file__).parent
    zip_buffer = io.BytesIO()
    with ZipFile(zip_buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    zip_path = f"{create_scratch_folder(SparkSession.active()).location}/{package_dir.name}-modules.zip"
    HadoopFileSystem(sc).create(zip_path, zip_buffer.getvalue())
    sc.addPyFile(zip_path)
