"""Materialize intermediate results on shared storage under `spark.checkpoint.dir`, so they survive executor loss.

Results are written as Parquet: downstream steps benefit from column pruning, and Spark has accurate
size statistics when choosing between a broadcast join and a shuffle join.
"""

import atexit
import tempfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, suppress
from functools import cache

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from curbside.sources.files import HadoopFileSystem, OwnFolder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions may fall back to the system temp folder."""
    sc = spark.sparkContext
    if folder := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return folder
    if sc.master.partition("[")[0] not in ("local", "local-cluster"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> OwnFolder:
    """Create an empty folder on shared storage. It is deleted at process exit unless removed earlier."""
    return HadoopFileSystem(spark.sparkContext).new_folder(
        _get_run_folder(spark.sparkContext, get_checkpoint_folder(spark)).location
    )


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet. The result stays readable until process exit, so it can be returned to callers."""
    return _round_trip_parquet(
        df, create_scratch_folder(df.sparkSession), df.sparkSession
    )


@contextmanager
def staged(
    spark: SparkSession, df: DataFrame, **parquet_options: str
) -> Iterator[DataFrame]:
    """Materialize a DataFrame, read it back in `spark`, and delete its files when the `with` block exits."""
    folder = create_scratch_folder(spark)
    try:
        yield _round_trip_parquet(df, folder, spark, **parquet_options)
    finally:
        folder.remove()


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from job metadata records, using Arrow so that no Python workers are needed."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any query plan."""
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")


def _round_trip_parquet(
    df: DataFrame,
    folder: OwnFolder,
    reader_session: SparkSession,
    **parquet_options: str,
) -> DataFrame:
    df.write.options(**parquet_options).parquet(f"{folder.location}/rows")
    return reader_session.read.schema(df.schema).parquet(f"{folder.location}/rows")


@cache
def _get_run_folder(sc: SparkContext, parent: str) -> OwnFolder:
    folder = HadoopFileSystem(sc).new_folder(parent)

    @atexit.register
    def clean_up_if_jvm_running() -> None:
        with suppress(Py4JError, ConnectionError):
            folder.remove()

    return folder
