"""The conform job: scan, drop blank rows, map by a spec, profile, write.

Everything after spec validation is one lazy plan: scan, blank filter,
mapping ``select``, unpivot, one aggregate, report rendering. Cleaning runs
before mapping and checks every source column, mapped or not.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conform.functions.blank import is_blank
from conform.operators.clean import drop_blank_rows
from conform.operators.mapping import apply_mapping
from conform.operators.profile import profile_columns
from conform.operators.report import profile_report, write_report
from conform.plans.output import materialize
from conform.plans.spec import Rule, check_spec, parse_spec
from conform.sources.csv_files import HeaderError, file_lines, header_problems, read_csv, read_header, split_header, unique_names
from conform.sources.csv_lines import csv_records


def conform_rows(df: DataFrame, rules: list[Rule], blank_columns: list[str] | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """Drop blank rows (over ``blank_columns``, default all string columns), then map."""
    return apply_mapping(drop_blank_rows(df, blank_columns), rules, keep=keep)


def profile_mapped(mapped: DataFrame, rules: list[Rule], by: list[str] | None = None) -> DataFrame:
    """The report rows ``(*by, position, column_name, unique_values, report_json)``."""
    names = [r.name for r in rules]
    freq = profile_columns(mapped, names, by=by, keep_nulls=bool(by))
    return profile_report(freq, names, by=by)


def read_spec_file(spark: SparkSession, path: str) -> str:
    """The text of a spec file (any Spark-readable path)."""
    rows = spark.read.text(path, wholetext=True).collect()
    if len(rows) != 1:
        raise FileNotFoundError(f"expected one spec file at {path}, found {len(rows)}")
    return rows[0].value


def run_pipeline(spark: SparkSession, csv_path: str, spec: str | list, out_path: str,
                 overwrite: bool = False, **csv_options) -> DataFrame:
    """Clean, map, profile one CSV file and write its JSON report to ``out_path``.

    ``spec`` is a spec file path, JSON text or a decoded list. The header and
    the spec are checked before any data is read: a header with
    case-clashing names, a bad spec, or a rule naming a column the header
    lacks raises ``HeaderError`` / ``SpecError`` and nothing is written.
    Empty header names are read as ``_c<i>`` (0-based position).
    Returns the report rows.
    """
    if isinstance(spec, str) and not spec.lstrip().startswith(("[", "{")):
        spec = read_spec_file(spark, spec)
    header = read_header(spark, csv_path)
    problems = header_problems(header)
    if problems:
        raise HeaderError(f"{csv_path}: " + "; ".join(problems))
    rules = parse_spec(spec, unique_names(header))
    raw = read_csv(spark, csv_path, header=header, **csv_options)
    # One row per output column: kept (spilling to disk if need be) so the
    # written file and the returned rows come from one scan; lost blocks are
    # recomputed from the plan.
    report = profile_mapped(conform_rows(raw, rules), rules).persist(StorageLevel.MEMORY_AND_DISK)
    write_report(report, out_path, overwrite=overwrite)
    return report


def run_pipelines(spark: SparkSession, csv_path: str, spec_path: str, out_path: str, by: str) -> DataFrame:
    """Do what :func:`run_pipeline` does for many CSV files at once, in one pass for all files of a spec.

    Each file and its spec lie in a folder ``<by>=<name>`` under ``csv_path`` and ``spec_path``; its JSON report goes to
    such a folder under ``out_path/report``. Headers and specs are checked before any record is
    read; a file that fails gets no report. Returns the report rows with ``file_name``, the name of the file's folder.
    """
    lines = file_lines(spark, csv_path, by)
    specs = spark.read.text(spec_path, wholetext=True).select(F.col(by).cast("string").alias("file_name"), F.col("value").alias("spec"))
    headers = lines.where("line_no = 1").select("file_name", F.col("line").alias("header"))
    files = materialize(headers.join(specs, "file_name"), f"{out_path}/files")
    rules, usable = {}, []
    # Many files share a header and a spec, so only different pairs are checked.
    for header, spec in files.select("header", "spec").distinct().collect():
        names = unique_names(split_header(header))
        found, _ = check_spec(spec, names)
        if found is None or header_problems(split_header(header)):
            continue
        rules[spec] = found
        usable.append((header, spec, list(rules).index(spec), len(names), [names.index(source) for source in _sources(found)]))
    usable = spark.createDataFrame(usable, "header string, spec string, spec_no int, width int, places array<int>")
    usable = files.join(F.broadcast(usable), ["header", "spec"]).drop("header", "spec")

    records = csv_records(lines).where("record_no > 0").join(usable, "file_name")
    records = records.where(~F.exists(F.slice("fields", F.lit(1), F.col("width")), is_blank))
    cells = records.select("file_name", "spec_no", F.transform("places", lambda place: F.get(F.col("fields"), place)).alias("cells"))
    # A row of NULLs, which no report counts, lets a file without other rows have its report.
    cells = cells.unionByName(usable.select("file_name", "spec_no", F.array().cast("array<string>").alias("cells")))
    cells = materialize(cells, f"{out_path}/cells")
    reports = [_reports_by_file(cells.where(F.col("spec_no") == i), found) for i, found in enumerate(rules.values())]
    if not reports:
        return spark.createDataFrame([], "file_name string, position int, column_name string, unique_values bigint, report_json string")
    reports = materialize(reduce(DataFrame.unionByName, reports), f"{out_path}/rows")
    write_report(reports.withColumnRenamed("file_name", by), f"{out_path}/report", by=[by])
    return reports


def _sources(rules: list[Rule]) -> list[str]:
    return list(dict.fromkeys(r.source for r in rules))


def _reports_by_file(rows: DataFrame, rules: list[Rule]) -> DataFrame:
    """Report rows of each file from its ``cells``, which hold the rules' sources in order."""
    sources = _sources(rules)
    # Longer than any other column's name, so that none is the same.
    file = "_" + max([*sources, *(r.name for r in rules)], key=len)
    named = rows.select(F.col("file_name").alias(file), *[F.get("cells", F.lit(i)).alias(s) for i, s in enumerate(sources)])
    mapped = conform_rows(named, rules, [], keep=[file])
    return profile_mapped(mapped, rules, by=[file]).withColumnRenamed(file, "file_name")
