"""Read folders of small CSV files line by line, so each file can be parsed using its own header."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, zeroifnull

from curbside.functions.filenames import path_of_uri


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all non-hidden files under a folder as rows of `file_path`, 1-based `line_no` and `line_text`.

    Large files are read in parallel blocks. A line's number is its position within its block plus
    the number of lines in the file's preceding blocks, which are counted in a first pass.
    """
    lines_df = (
        spark.read.option("recursiveFileLookup", True)
        .text(folder)
        .select(
            col("_metadata.file_path").alias("location"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("row_id"),
            col("value").alias("line_text"),
        )
    )
    preceding_blocks_window = (
        Window.partitionBy("location")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets_df = (
        lines_df.groupBy("location", "block")
        .agg(count("*").alias("lines"), F.min("row_id").alias("first_id"))
        .select(
            "location",
            "block",
            path_of_uri(col("location")).alias("file_path"),
            (
                zeroifnull(F.sum("lines").over(preceding_blocks_window))
                + 1
                - col("first_id")
            ).alias("offset"),
        )
    )
    joined_df = lines_df.join(block_offsets_df, ["location", "block"])
    return joined_df.select(
        "file_path", (col("row_id") + col("offset")).alias("line_no"), "line_text"
    )
