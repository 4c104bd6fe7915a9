"""Jobs that export the database inventory as indented text, JSON or sorted CSV.

Each job accepts the inventory as a DataFrame or a path to CSV files with a header. The output part
files preserve the result order when read in filename order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, lit, size

from scanlake.operators import inventory as operators
from scanlake.operators.inventory import HIERARCHY_LEVELS
from scanlake.scratch import materialize
from scanlake.sources.csv_files import FileSet
from scanlake.sources.csv_reports import data_rows, add_cell_columns
from scanlake.sources.text_files import write_csv


def read_inventory(spark: SparkSession, source: DataFrame | str) -> DataFrame:
    """Read the inventory. CSV columns may be in any order, and extra columns are ignored."""
    if isinstance(source, DataFrame):
        return source
    files = FileSet.at(spark, source).read()
    headers = materialize(files.headers(), "headers")
    invalid_header = headers.filter(
        size(array_except(lit(list(HIERARCHY_LEVELS)), "header")) > 0
    ).first()
    if invalid_header:
        raise ValueError(
            f"{invalid_header.filepath} lacks one of the columns {', '.join(HIERARCHY_LEVELS)}"
        )
    return add_cell_columns(
        files, data_rows(files, headers, HIERARCHY_LEVELS), HIERARCHY_LEVELS
    ).select(*HIERARCHY_LEVELS)


def write_report(
    spark: SparkSession, source: DataFrame | str, output_folder: str
) -> DataFrame:
    """Write an indented text report of environments, hosts and databases, and return its lines."""
    lines = operators.build_report_lines(read_inventory(spark, source))
    lines.select("line").write.text(output_folder)
    return lines


def write_tree(
    spark: SparkSession, source: DataFrame | str, output_folder: str
) -> DataFrame:
    """Write the hierarchy as JSON lines, sorted at each level, and return one row per host."""
    hosts = operators.nest_hosts(read_inventory(spark, source))
    operators.nest_environments(hosts).write.json(output_folder)
    return hosts


def write_sorted(
    spark: SparkSession, source: DataFrame | str, output_folder: str
) -> DataFrame:
    """Write the sorted inventory as CSV with a header, and return its numbered rows."""
    sorted_df = operators.sort_inventory(read_inventory(spark, source))
    write_csv(sorted_df.select(*HIERARCHY_LEVELS), output_folder)
    return sorted_df
