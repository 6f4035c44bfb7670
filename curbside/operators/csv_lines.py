"""Parses multiple CSV files from a DataFrame of their lines, using each file's own header.

Spark's CSV reader applies one column order to all files in a scan and can't distinguish an extra
field from a valid one. Here each file's header is joined to its lines, so any number of layouts is
parsed in one pass. The input has `file_path`, `line_no` and `line_text`; the line with the lowest
`line_no` in each file is its header.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    count_if,
    get,
    lit,
    min_by,
    pmod,
    shiftright,
    size,
    struct,
)

from curbside.functions.csv_text import (
    missing_columns,
    has_extra_fields,
    header_names,
    split_fields,
    unquote,
)
from curbside.functions.fields import parse_text
from curbside.schemas import EXPORT_FIELDS, REQUEST_COLUMNS

# Salt the header join: blocks of 4,096 lines go to sections round-robin, spreading a large file across many tasks.
_SECTION_BITS = 12
_MAX_SECTIONS = 65_536


def check_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its columns, missing export fields, extra columns, and whether it can be loaded."""
    names = col("names")
    files = lines.groupBy("file_path").agg(
        min_by("line_text", "line_no").alias("header"),
        count_if(col("line_text") != "").alias("filled_lines"),
    )
    return files.withColumn("names", header_names(col("header"))).select(
        "file_path",
        array_join(names, ",").alias("column_names"),
        array_join(missing_columns(names, EXPORT_FIELDS), ",").alias("missing_columns"),
        array_join(F.filter(names, lambda name: ~name.isin(*EXPORT_FIELDS)), ",").alias(
            "extra_columns"
        ),
        (size(missing_columns(names, REQUEST_COLUMNS)) == 0).alias("accepted"),
        (col("filled_lines") - (col("header") != "").cast("long")).alias("data_lines"),
    )


def parse_header_layouts(lines: DataFrame) -> DataFrame:
    """Parse each file's header into a column layout, replicated once per `section` of the file.

    `positions` holds the 1-based index of each export field (0 if absent), `width` is the column
    count, and `lacks` lists the missing required columns. `has_header` is true for one section per file.
    """
    names, header = col("names"), col("header")
    return (
        lines.groupBy("file_path", _section().alias("section"))
        .agg(F.min(struct("line_no", "line_text")).alias("lowest"))
        .withColumn("header", F.min("lowest").over(Window.partitionBy("file_path")))
        .withColumn("names", header_names(header["line_text"]))
        .select(
            "file_path",
            "section",
            (col("lowest.line_no") == header["line_no"]).alias("has_header"),
            header["line_no"].alias("header_line"),
            array(
                *(array_position(names, name).cast("int") for name in EXPORT_FIELDS)
            ).alias("positions"),
            size(names).alias("width"),
            missing_columns(names, REQUEST_COLUMNS).alias("lacks"),
        )
    )


def parse_raw_rows(lines: DataFrame, file_layouts: DataFrame) -> DataFrame:
    """Extract the export fields from every well-formed line in the files that have all required columns."""
    field_columns = {
        name: get("cells", get("positions", index) - 1)
        for index, name in enumerate(EXPORT_FIELDS)
    }
    return (
        _join_layouts(lines, file_layouts)
        .filter(~col("has_surplus"))
        .withColumn("cells", split_fields(col("line_text")))
        .withColumns(field_columns)
        .withColumns({name: unquote(col(name)) for name in EXPORT_FIELDS})
        .select(
            "file_path",
            "line_no",
            *(parse_text(col(name)).alias(name) for name in EXPORT_FIELDS),
        )
    )


def find_lines_with_extra_fields(
    lines: DataFrame, file_layouts: DataFrame
) -> DataFrame:
    """Return lines with more fields than their header, for quarantine. Their fields can't be mapped to columns."""
    return (
        _join_layouts(lines, file_layouts)
        .filter("has_surplus")
        .select(
            "file_path",
            "line_no",
            lit("surplus_fields").alias("reason"),
            col("line_text").alias("detail"),
        )
    )


def _join_layouts(lines: DataFrame, file_layouts: DataFrame) -> DataFrame:
    return (
        lines.filter(col("line_text") != "")
        .withColumn("section", _section())
        .join(file_layouts.filter(size("lacks") == 0), ["section", "file_path"])
        .filter(col("line_no") > col("header_line"))
        .withColumn("has_surplus", has_extra_fields(col("line_text"), col("width")))
    )


def _section() -> Column:
    return pmod(shiftright("line_no", _SECTION_BITS), lit(_MAX_SECTIONS))
