"""What the landed tables' values say about keys and references between columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from conform.operators.clean import drop_blank_rows
from conform.operators.dependencies import column_dependencies, shared_values
from conform.operators.profile import profile_columns
from conform.sources.tables import CATALOGUE_COLUMNS, read_table

LANDED_TABLES = ["catalogue", "people", "csv_lines", "file_manifest", "mapping_specs"]

# What ``foreign_key_candidates`` returns for the narrow tables alone, to compare with.
SHARED_VALUES_SQL = """
WITH cells AS (
    SELECT 'file_manifest' AS t, unnest([{'c': 'file_name', 'v': file_name}, {'c': 'layout', 'v': layout},
        {'c': 'stored_as', 'v': stored_as}, {'c': 'spec_id', 'v': spec_id::VARCHAR},
        {'c': 'declared_rows', 'v': declared_rows::VARCHAR}]) AS x FROM file_manifest
    UNION ALL
    SELECT 'mapping_specs', unnest([{'c': 'spec_id', 'v': spec_id::VARCHAR}, {'c': 'layout', 'v': layout},
        {'c': 'spec_json', 'v': spec_json}]) FROM mapping_specs
    UNION ALL
    SELECT 'people', unnest([{'c': 'name', 'v': name}, {'c': 'age', 'v': age}, {'c': 'birthday', 'v': birthday},
        {'c': 'gender', 'v': gender}, {'c': 'source_file', 'v': source_file}]) FROM people
), held AS (SELECT t, x.c AS c, x.v AS v, count(*) AS n FROM cells WHERE x.v IS NOT NULL GROUP BY ALL),
facts AS (SELECT t, c, count(*) AS distinct_values, max(n) = 1 AS alone FROM held GROUP BY ALL)
SELECT a.t AS from_table, a.c AS from_column, b.t AS to_table, b.c AS to_column, f.distinct_values AS from_values,
    count(*) AS matched, count(*) / max(f.distinct_values) AS coverage, g.alone AS to_unique
FROM held a JOIN held b ON a.v = b.v AND (a.t, a.c) <> (b.t, b.c)
JOIN facts f ON (f.t, f.c) = (a.t, a.c) JOIN facts g ON (g.t, g.c) = (b.t, b.c)
GROUP BY ALL
"""


def catalogue_column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How nearly each export column of the cleaned catalogue determines each other one."""
    table = read_table(spark, tables_dir, "catalogue")
    return column_dependencies(drop_blank_rows(table, CATALOGUE_COLUMNS), CATALOGUE_COLUMNS)


def foreign_key_candidates(spark: SparkSession, tables_dir: str, tables: list[str] | None = None) -> DataFrame:
    """Pairs of columns of the landed tables that share values, and how much of one the other covers.

    Timestamps take no part; numbers compare as their decimal text.
    """
    counted = []
    for name in tables or LANDED_TABLES:
        table = read_table(spark, tables_dir, name)
        columns = [f.name for f in table.schema.fields if not isinstance(f.dataType, TimestampType)]
        counted.append(profile_columns(table, columns).select(F.lit(name).alias("table_name"), "column_name", "value", "value_count"))
    return shared_values(reduce(DataFrame.unionByName, counted))
