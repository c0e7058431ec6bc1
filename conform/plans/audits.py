"""Data-quality audit jobs over the landing tables.

Each job takes ``(spark, tables_dir)`` and returns a lazy ``DataFrame``.
Where a measure depends only on a cell's text, the job first counts each
distinct ``(column, value)`` once and evaluates the measure on those
distinct values, weighting by their counts: the expensive per-value work
then scales with the number of distinct texts, not rows, and hot values are
absorbed by the map-side partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conform.functions.blank import is_blank
from conform.functions.convert import (
    NUMBER_TEXT,
    decimal_rule,
    integer_rule,
    pattern_date_rule,
)
from conform.functions.text import normalize_text, value_shape
from conform.operators.clean import blank_row_quarantine, col, dedupe_exact_rows, drop_blank_rows, keep_predicate
from conform.operators.mapping import convert
from conform.operators.profile import column_list, profile_columns, top_values
from conform.operators.quality import length_stats, null_blank_counts, numeric_summary
from conform.plans.output import output_dir
from conform.plans.pipeline import conform_rows
from conform.plans.spec import Rule
from conform.sources.tables import CATALOGUE_COLUMNS, PEOPLE_COLUMNS, load_spec, read_table

EXPORTS = (("people", PEOPLE_COLUMNS), ("catalogue", CATALOGUE_COLUMNS))


def utc_day(ts):
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _tagged(df: DataFrame, table: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), "*")


def null_blank_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL, blank and filled cells of every raw export column, before cleaning."""
    parts = [
        _tagged(null_blank_counts(read_table(spark, tables_dir, t), cols), t) for t, cols in EXPORTS
    ]
    return parts[0].unionByName(parts[1])


def value_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Code-point length statistics of every export column of both exports."""
    parts = [
        _tagged(length_stats(read_table(spark, tables_dir, t), cols), t)
        for t, cols in (("catalogue", CATALOGUE_COLUMNS), ("people", PEOPLE_COLUMNS))
    ]
    return parts[0].unionByName(parts[1])


def blank_rows_quarantined(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The rows the blank rule drops from both exports, with the blank columns.

    Each export is written cleaned (``cleaned/<table>``) and its dropped rows
    beside it (``quarantine``), so dropped data can be inspected or replayed;
    cleaned plus quarantined rows give each input exactly.
    """
    path = output_dir(spark, "blank_row_quarantine", out_dir)
    parts = []
    for table, columns in EXPORTS:
        raw = read_table(spark, tables_dir, table)
        drop_blank_rows(raw, columns).write.parquet(f"{path}/cleaned/{table}")
        parts.append(blank_row_quarantine(raw, columns, table, carry=["source_file"]))
    parts[0].unionByName(parts[1]).write.parquet(f"{path}/quarantine")
    return spark.read.parquet(f"{path}/quarantine")


def cast_failures(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """``(column_name, source_text, failures)``: non-NULL sources that became NULL.

    Distinct source texts are counted first, in one scan; each rule is then
    evaluated once per distinct text of its source column.
    """
    sources = sorted({r.source for r in rules})
    freq = profile_columns(df.select(*[col(s) for s in sources]), sources)
    failed = F.array(*[F.when((F.col("column_name") == r.source) & convert(F.col("value"), r).isNull(), r.name) for r in rules])
    return freq.select(F.explode(F.array_compact(failed)).alias("column_name"),
                       F.col("value").alias("source_text"), F.col("value_count").alias("failures"))


def catalogue_cast_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source texts that fail their spec-4 conversion, per output column."""
    _, rules = load_spec(spark, tables_dir, 4)
    cleaned = drop_blank_rows(read_table(spark, tables_dir, "catalogue"), CATALOGUE_COLUMNS)
    return cast_failures(cleaned, rules)


def shape_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, shape, value_count, distinct_values)`` of non-NULL values."""
    freq = profile_columns(df, columns)
    return (
        freq.groupBy("column_name", value_shape(F.col("value")).alias("shape"))
        .agg(F.sum("value_count").alias("value_count"), F.count(F.lit(1)).alias("distinct_values"))
    )


def value_pattern_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapes (digits as 9, letters as A/a) of selected raw columns of both exports."""
    picks = (("people", ["age", "birthday", "gender"]),
             ("catalogue", ["id", "weight_lbs", "regular_price", "sale_price", "date_sale_price_starts", "stock"]))
    parts = [_tagged(shape_profile(read_table(spark, tables_dir, t), cols), t) for t, cols in picks]
    return parts[0].unionByName(parts[1])


# The type ladder of column inference, narrowest first.
INFER_DECIMAL = (18, 4)
DATE_PATTERNS = ("dd-MM-yyyy", "yyyy-MM-dd")


def infer_types(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, suggested_type, n_values, int_fail_share, date_fmt)`` per column.

    Considers non-NULL, non-blank cells. The ladder is boolean, int, bigint,
    decimal, date (``dd-MM-yyyy`` or ``yyyy-MM-dd``), string; the suggestion
    is the first step every value passes.
    """
    freq = profile_columns(df, columns).where(~is_blank(F.col("value")))
    v = F.col("value")
    whole = v.rlike(r"^[\x00-\x20]*[+-]?\d+[\x00-\x20]*$")
    checks = {
        "boolean": F.lower(v).isin("0", "1", "true", "false"),
        "int": whole & integer_rule(v, "int").isNotNull(),
        "bigint": whole & integer_rule(v, "bigint").isNotNull(),
        "decimal": decimal_rule(v, *INFER_DECIMAL).isNotNull(),
        "date1": pattern_date_rule(v, DATE_PATTERNS[0]).isNotNull(),
        "date2": pattern_date_rule(v, DATE_PATTERNS[1]).isNotNull(),
    }
    w = F.col("value_count")
    per_column = freq.groupBy("column_name").agg(
        F.sum(w).alias("n_values"),
        *[F.sum(F.when(~ok, w).otherwise(0)).alias(f"fail_{k}") for k, ok in checks.items()],
    )
    passes = {k: F.col(f"fail_{k}") == 0 for k in checks}
    suggested = (
        F.when(passes["boolean"], "boolean").when(passes["int"], "int").when(passes["bigint"], "bigint")
        .when(passes["decimal"], "decimal").when(passes["date1"] | passes["date2"], "date")
        .otherwise("string")
    )
    date_fmt = F.when(passes["date1"], DATE_PATTERNS[0]).when(passes["date2"], DATE_PATTERNS[1])
    names = F.broadcast(column_list(df.sparkSession, columns))
    return names.join(per_column, "column_name", "left").select(
        "position",
        "column_name",
        F.when(F.col("n_values") > 0, suggested).alias("suggested_type"),
        F.coalesce("n_values", F.lit(0)).cast("bigint").alias("n_values"),
        F.when(F.col("n_values") > 0, F.col("fail_int") / F.col("n_values")).cast("double").alias("int_fail_share"),
        F.when(F.col("n_values") > 0, date_fmt).alias("date_fmt"),
    )


def catalogue_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Narrowest type converting every non-blank value of each catalogue export column."""
    return infer_types(read_table(spark, tables_dir, "catalogue"), CATALOGUE_COLUMNS).select(
        "column_name", "suggested_type", "n_values", "int_fail_share")


def suggest_rules(inferred: DataFrame) -> DataFrame:
    """``(position, column_name, rule_json)``: a reviewable spec from inferred types.

    Output names are the header names lower-cased with every run of other
    characters than a-z and 0-9 turned into one ``_`` (trimmed at the ends);
    a clash gives later columns ``_2``, ``_3``. Decimal rules get size 18
    and precision 4; date rules the pattern that matched.
    """
    base = F.regexp_replace(F.regexp_replace(F.lower("column_name"), "[^a-z0-9]+", "_"), "^_+|_+$", "")
    rows = inferred.where(F.col("suggested_type").isNotNull()).withColumn("base", base)
    nth = F.row_number().over(Window.partitionBy("base").orderBy("position"))
    rows = rows.withColumn("new_name", F.when(nth == 1, F.col("base")).otherwise(F.concat("base", F.lit("_"), nth.cast("string"))))
    is_dec = F.col("suggested_type") == "decimal"
    rule = F.struct(
        F.col("column_name").alias("existing_col_name"),
        F.col("new_name").alias("new_col_name"),
        F.col("suggested_type").alias("new_data_type"),
        F.when(is_dec, F.lit(str(INFER_DECIMAL[0]))).alias("size"),
        F.when(is_dec, F.lit(str(INFER_DECIMAL[1]))).alias("precision"),
        F.when(F.col("suggested_type") == "date", F.col("date_fmt")).alias("fmt"),
    )
    return rows.select("position", "column_name", F.to_json(rule).alias("rule_json"))


def suggest_catalogue_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mapping spec suggestion for the catalogue export, one rule per column."""
    inferred = infer_types(read_table(spark, tables_dir, "catalogue"), CATALOGUE_COLUMNS)
    return suggest_rules(inferred)


def repeated_rows(df: DataFrame, table: str, row_id: str, has_modified: bool) -> DataFrame:
    """Rows occurring more than once (all columns equal, NULLs equal), with copies."""
    groups = df.groupBy(*[col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") >= 2).select(
        F.lit(table).alias("table_name"),
        "source_file",
        col(row_id).alias("row_id"),
        (F.col("modified_at") if has_modified else F.lit(None).cast("timestamp")).alias("modified_at"),
        "copies",
    )


def duplicate_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows of both exports with how many times each occurs."""
    people = repeated_rows(read_table(spark, tables_dir, "people"), "people", "name", False)
    catalogue = repeated_rows(read_table(spark, tables_dir, "catalogue"), "catalogue", "id", True)
    return people.unionByName(catalogue)


def dedupe_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct people row once."""
    return dedupe_exact_rows(read_table(spark, tables_dir, "people"))


def normalized_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column_name, value, value_count, variants)`` after light normalisation.

    Distinct stored texts are counted first, so the Python normaliser runs
    once per distinct text; the second aggregate merges the variants.
    """
    freq = profile_columns(df, columns)
    normed = freq.withColumn("norm", normalize_text(F.col("value")))
    return normed.groupBy("column_name", F.col("norm").alias("value")).agg(
        F.sum("value_count").alias("value_count"), F.count(F.lit(1)).alias("variants"))


def people_normalized_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names and genders counted after NFC, trimming, spacing and case folding."""
    cleaned = drop_blank_rows(read_table(spark, tables_dir, "people"), PEOPLE_COLUMNS)
    return normalized_counts(cleaned, ["name", "gender"])


SPEC4_NUMERIC = ["product_id", "stock", "regular_price", "sale_price", "length_in", "position", "download_limit"]


def catalogue_spec4(spark: SparkSession, tables_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Catalogue rows after the blank rule, mapped by spec 4."""
    _, rules = load_spec(spark, tables_dir, 4)
    return conform_rows(read_table(spark, tables_dir, "catalogue"), rules, CATALOGUE_COLUMNS, keep=keep)


def numeric_column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, min, max, mean and sample deviation of spec 4's numeric outputs."""
    return numeric_summary(catalogue_spec4(spark, tables_dir), SPEC4_NUMERIC)


def decimal_classes(df: DataFrame, targets: list[tuple[int, Rule]]) -> DataFrame:
    """``(spec_id, column_name, class, rows, max_abs)`` for decimal rules.

    Classes: ``ok`` converts; ``overflow`` is a number whose rounded value
    needs more integer digits than the type has; ``not_a_number`` otherwise.
    All rules are classified in one pass: one struct per rule, exploded, one
    aggregate.
    """
    items = []
    for spec_id, r in targets:
        src = col(r.source)
        p, s = r.decimal_digits
        number = src.rlike(NUMBER_TEXT)
        klass = (F.when(decimal_rule(src, p, s).isNotNull(), "ok")
                 .when(number, "overflow").otherwise("not_a_number"))
        magnitude = F.abs(F.regexp_extract(src, NUMBER_TEXT, 1).try_cast("double"))
        items.append(F.when(src.isNotNull(), F.struct(
            F.lit(spec_id).cast("bigint").alias("spec_id"), F.lit(r.name).alias("column_name"),
            klass.alias("class"), magnitude.alias("magnitude"))))
    exploded = df.select(F.inline(F.filter(F.array(*items), lambda x: x.isNotNull())))
    return exploded.groupBy("spec_id", "column_name", "class").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max(F.when(F.col("class") == "overflow", F.col("magnitude"))).alias("max_abs"),
    )


def decimal_overflow_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decimal rules of specs 2, 4 and 5: values that fit, overflow or are not numbers."""
    targets = []
    for spec_id in (2, 4, 5):
        _, rules = load_spec(spark, tables_dir, spec_id)
        targets += [(spec_id, r) for r in rules if r.data_type == "decimal"]
    cleaned = drop_blank_rows(read_table(spark, tables_dir, "catalogue"), CATALOGUE_COLUMNS)
    return decimal_classes(cleaned, targets)


def date_violations(df: DataFrame, spec_id: int, rule: Rule) -> DataFrame:
    """Failing date texts of one rule grouped by shape, with an example."""
    freq = profile_columns(df.select(col(rule.source)), [rule.source])
    failed = freq.where(convert(F.col("value"), rule).isNull())
    return failed.groupBy(value_shape(F.col("value")).alias("shape")).agg(
        F.sum("value_count").alias("violations"),
        F.count(F.lit(1)).alias("distinct_values"),
        F.min("value").alias("example"),
    ).select(F.lit(spec_id).cast("bigint").alias("spec_id"), F.lit(rule.source).alias("source_column"),
             "shape", "violations", "distinct_values", "example")


def date_pattern_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Birthday texts failing spec 1 and sale-end texts failing spec 6, by shape."""
    parts = []
    for spec_id, table, cols, source in ((1, "people", PEOPLE_COLUMNS, "birthday"),
                                          (6, "catalogue", CATALOGUE_COLUMNS, "date_sale_price_ends")):
        _, rules = load_spec(spark, tables_dir, spec_id)
        rule = next(r for r in rules if r.source == source)
        cleaned = drop_blank_rows(read_table(spark, tables_dir, table), cols)
        parts.append(date_violations(cleaned, spec_id, rule))
    return parts[0].unionByName(parts[1])


def top_values_per_column(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values of each catalogue export column."""
    catalogue = read_table(spark, tables_dir, "catalogue")
    return top_values(profile_columns(catalogue, CATALOGUE_COLUMNS), k)


def profile_by_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value frequencies of the spec-1 people columns per source file."""
    _, rules = load_spec(spark, tables_dir, 1)
    mapped = conform_rows(read_table(spark, tables_dir, "people"), rules, PEOPLE_COLUMNS, keep=["source_file"])
    return profile_columns(mapped, [r.name for r in rules], by=["source_file"])


def profile_by_export_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spec-2 catalogue frequencies per UTC day of ``modified_at``, NULLs counted."""
    _, rules = load_spec(spark, tables_dir, 2)
    raw = read_table(spark, tables_dir, "catalogue")
    cleaned = raw.where(keep_predicate(raw, CATALOGUE_COLUMNS)).withColumn("day", utc_day(F.col("modified_at")))
    mapped = conform_rows(cleaned, rules, [], keep=["day"])
    return profile_columns(mapped, [r.name for r in rules], by=["day"], keep_nulls=True)


def arrival_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(file_name, day)``: the UTC day each landed file arrived."""
    return read_table(spark, tables_dir, "file_manifest").select(
        "file_name", utc_day(F.col("arrived_at")).alias("day"))


def daily_quality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival day: catalogue rows in, blank-dropped, kept and spec-2 failures."""
    _, rules = load_spec(spark, tables_dir, 2)
    by_name = {r.source: r for r in rules}
    raw = read_table(spark, tables_dir, "catalogue")
    rows = raw.join(arrival_days(spark, tables_dir), raw["source_file"] == F.col("file_name"))
    kept = keep_predicate(raw, CATALOGUE_COLUMNS)

    def failed(source: str):
        return kept & col(source).isNotNull() & convert(col(source), by_name[source]).isNull()

    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~kept).alias("blank_dropped"),
        F.count_if(kept).alias("kept"),
        F.count_if(failed("id")).alias("id_failures"),
        F.count_if(failed("weight_lbs")).alias("weight_failures"),
    ).withColumn("blank_share", (F.col("blank_dropped") / F.col("rows_in")).cast("double"))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files overtaken in arrival by files exported later, and their stale rows.

    A file is late when some file exported later arrived earlier, that is
    when the minimum arrival over all later exports precedes its own. That
    suffix minimum comes from a window over export days (one row per day)
    and a window within each export day, so no task sees the whole manifest.
    """
    manifest = read_table(spark, tables_dir, "file_manifest").select("file_name", "exported_at", "arrived_at")
    m = (manifest.withColumn("eday", utc_day(F.col("exported_at")))
         .withColumn("emicros", F.unix_micros("exported_at")))
    per_day = m.groupBy("eday").agg(F.min("arrived_at").alias("day_min"))
    later_days = per_day.select("eday", F.min("day_min").over(
        Window.orderBy(F.col("eday").desc()).rowsBetween(Window.unboundedPreceding, -1)).alias("later_days_min"))
    same_day = (Window.partitionBy("eday").orderBy(F.col("emicros").desc())
                .rangeBetween(Window.unboundedPreceding, -1))
    m = m.withColumn("later_same_min", F.min("arrived_at").over(same_day)).join(later_days, "eday")
    late = F.least(F.col("later_days_min"), F.col("later_same_min")) < F.col("arrived_at")
    catalogue = read_table(spark, tables_dir, "catalogue").select("source_file", "modified_at")
    stale = (catalogue.join(manifest.select("file_name", "exported_at"), F.col("source_file") == F.col("file_name"))
             .where(F.col("modified_at") < F.col("exported_at") - F.expr("INTERVAL 24 HOURS"))
             .groupBy("file_name").agg(F.count(F.lit(1)).alias("stale_rows")))
    return m.join(stale, "file_name", "left").select(
        "file_name", "exported_at", "arrived_at",
        ((F.unix_micros("arrived_at") - F.col("emicros")) / F.lit(3_600_000_000)).cast("double").alias("delay_hours"),
        F.coalesce(late, F.lit(False)).alias("late"),
        F.coalesce("stale_rows", F.lit(0)).cast("bigint").alias("stale_rows"),
    )


def strict_date(c, fmt: str):
    """The date a text names when it is exactly ``fmt``'s rendering of it, else NULL."""
    return F.when(pattern_date_rule(c, fmt).isNotNull(), F.try_to_date(c, fmt))


def person_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People written differently who share a normalised name and birth date.

    The Python name normaliser runs once per distinct name; its keys are
    joined back to the distinct ``(name, birthday, source_file)``.
    """
    from conform.functions.text import person_name_key

    cleaned = drop_blank_rows(read_table(spark, tables_dir, "people"), PEOPLE_COLUMNS)
    distinct = (cleaned.where(F.col("name").isNotNull())
                .groupBy("name", "birthday", "source_file").agg(F.count(F.lit(1)).alias("n")))
    born = F.coalesce(strict_date(F.col("birthday"), "dd-MM-yyyy"), strict_date(F.col("birthday"), "yyyy-MM-dd"))
    dated = distinct.withColumn("birth_date", born).where(F.col("birth_date").isNotNull())
    keyed = dated.join(dated.select("name").distinct().withColumn("norm_name", person_name_key(F.col("name"))), "name")
    return (keyed.groupBy("norm_name", "birth_date").agg(
        F.sum("n").alias("rows"),
        F.count_distinct("name", "birthday").alias("variants"),
        F.count_distinct("source_file").alias("files"),
    ).where(F.col("variants") >= 2))


# Reference SQL (DuckDB) for some audits; the test suite compares the two.

DEDUPE_PEOPLE_SQL = "SELECT DISTINCT * FROM people"


def _null_blank_sql(table: str, columns: list[str]) -> str:
    cells = ", ".join(f'"{c}"' for c in columns)
    return (
        f"SELECT '{table}' AS table_name, column_name, count(*) AS rows, "
        "count(*) FILTER (WHERE value IS NULL) AS nulls, "
        "count(*) FILTER (WHERE value IS NOT NULL AND NOT regexp_matches(value, '[^\\x00-\\x20]')) AS blanks, "
        "count(*) FILTER (WHERE regexp_matches(value, '[^\\x00-\\x20]')) AS filled, "
        "CAST(count(*) FILTER (WHERE value IS NULL) AS DOUBLE) / count(*) AS null_share "
        f"FROM (SELECT {cells} FROM {table}) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({cells})) "
        "GROUP BY column_name"
    )


NULL_BLANK_RATES_SQL = (
    _null_blank_sql("people", PEOPLE_COLUMNS) + " UNION ALL " + _null_blank_sql("catalogue", CATALOGUE_COLUMNS)
)

TOP_VALUES_PER_COLUMN_SQL = (
    "SELECT column_name, CAST(rank AS INTEGER) AS rank, value, value_count FROM ("
    "SELECT column_name, value, value_count, row_number() OVER (PARTITION BY column_name "
    "ORDER BY value_count DESC, value ASC) AS rank FROM ("
    "SELECT column_name, value, count(*) AS value_count FROM (UNPIVOT (SELECT "
    + ", ".join(f'"{c}"' for c in CATALOGUE_COLUMNS)
    + " FROM catalogue) ON COLUMNS(*) INTO NAME column_name VALUE value) GROUP BY column_name, value)) "
    "WHERE rank <= 10"
)


_SHAPE = ("translate({c}, '0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz', '"
          + "9" * 10 + "A" * 26 + "a" * 26 + "')")


def _shape_sql(table: str, columns: list[str]) -> str:
    cells = ", ".join(f'"{c}"' for c in columns)
    return (
        f"SELECT '{table}' AS table_name, column_name, " + _SHAPE.format(c="value") + " AS shape, "
        "count(*) AS value_count, count(DISTINCT value) AS distinct_values "
        f"FROM (UNPIVOT (SELECT {cells} FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE value) "
        "GROUP BY column_name, shape"
    )


VALUE_PATTERN_PROFILE_SQL = (
    _shape_sql("people", ["age", "birthday", "gender"]) + " UNION ALL "
    + _shape_sql("catalogue", ["id", "weight_lbs", "regular_price", "sale_price", "date_sale_price_starts", "stock"])
)


def _daily_trend_sql() -> str:
    from conform.plans.operations import INTEGER_RULE_SQL, NUMBER_RULE_SQL, keep_all_sql

    kept = keep_all_sql(CATALOGUE_COLUMNS)
    return (
        "WITH r AS (SELECT c.*, CAST(timezone('UTC', m.arrived_at) AS DATE) AS day, (" + kept + ") AS kept "
        "FROM catalogue c JOIN file_manifest m ON m.file_name = c.source_file) "
        "SELECT day, count(*) AS rows_in, count(*) FILTER (WHERE NOT kept) AS blank_dropped, "
        "count(*) FILTER (WHERE kept) AS kept, "
        "count(*) FILTER (WHERE kept AND id IS NOT NULL AND " + INTEGER_RULE_SQL.format(c="id", t="INTEGER")
        + " IS NULL) AS id_failures, "
        "count(*) FILTER (WHERE kept AND weight_lbs IS NOT NULL AND TRY_CAST("
        + NUMBER_RULE_SQL.format(c="weight_lbs") + " AS DECIMAL(4,3)) IS NULL) AS weight_failures, "
        "CAST(count(*) FILTER (WHERE NOT kept) AS DOUBLE) / count(*) AS blank_share FROM r GROUP BY day"
    )


def _source_file_profile_sql() -> str:
    from conform.plans.operations import INTEGER_RULE_SQL, keep_all_sql

    return (
        "SELECT source_file, column_name, value, count(*) AS value_count FROM (UNPIVOT (SELECT source_file, "
        "name AS given_name, CAST(" + INTEGER_RULE_SQL.format(c="age", t="INTEGER") + " AS VARCHAR) AS years, "
        "CASE WHEN regexp_full_match(birthday, '\\d{2}-\\d{2}-\\d{4}') "
        "THEN strftime(try_strptime(birthday, '%d-%m-%Y'), '%d-%m-%Y') END AS dob FROM people WHERE "
        + keep_all_sql(PEOPLE_COLUMNS) + ") ON given_name, years, dob INTO NAME column_name VALUE value) "
        "GROUP BY source_file, column_name, value"
    )


def _late_arrival_sql() -> str:
    return (
        "SELECT f.file_name, f.exported_at, f.arrived_at, "
        "(epoch_us(f.arrived_at) - epoch_us(f.exported_at)) / 3600000000.0 AS delay_hours, "
        "EXISTS (SELECT 1 FROM file_manifest g WHERE g.exported_at > f.exported_at AND g.arrived_at < f.arrived_at) "
        "AS late, (SELECT count(*) FROM catalogue c WHERE c.source_file = f.file_name AND "
        "c.modified_at < f.exported_at - INTERVAL 24 HOURS) AS stale_rows FROM file_manifest f"
    )


def _duplicate_rows_sql() -> str:
    return (
        "SELECT 'people' AS table_name, source_file, name AS row_id, CAST(NULL AS TIMESTAMPTZ) AS modified_at, "
        "copies FROM (SELECT *, count(*) AS copies FROM people GROUP BY ALL HAVING count(*) >= 2) UNION ALL "
        "SELECT 'catalogue', source_file, id, modified_at, copies FROM (SELECT *, count(*) AS copies FROM catalogue "
        "GROUP BY ALL HAVING count(*) >= 2)"
    )


# Reference SQL (DuckDB) for the daily trend, per-file profiles, late arrivals and repeats.
DAILY_QUALITY_TREND_SQL = _daily_trend_sql()
PROFILE_BY_SOURCE_FILE_SQL = _source_file_profile_sql()
LATE_ARRIVAL_REPORT_SQL = _late_arrival_sql()
DUPLICATE_ROW_REPORT_SQL = _duplicate_rows_sql()


def _numeric_summary_sql() -> str:
    from conform.plans.operations import INTEGER_RULE_SQL, NUMBER_RULE_SQL, keep_all_sql

    exprs = {
        "product_id": INTEGER_RULE_SQL.format(c="id", t="BIGINT"),
        "stock": INTEGER_RULE_SQL.format(c="stock", t="INTEGER"),
        "regular_price": "TRY_CAST(" + NUMBER_RULE_SQL.format(c="regular_price") + " AS DECIMAL(10,2))",
        "sale_price": "TRY_CAST(" + NUMBER_RULE_SQL.format(c="sale_price") + " AS DECIMAL(10,2))",
        "length_in": "TRY_CAST(" + NUMBER_RULE_SQL.format(c="length_in") + " AS DOUBLE)",
        "position": INTEGER_RULE_SQL.format(c="position", t="SMALLINT"),
        "download_limit": INTEGER_RULE_SQL.format(c="download_limit", t="TINYINT"),
    }
    mapped = ("SELECT " + ", ".join(f"CAST({e} AS DOUBLE) AS {n}" for n, e in exprs.items())
              + " FROM catalogue WHERE " + keep_all_sql(CATALOGUE_COLUMNS))
    return " UNION ALL ".join(
        f"SELECT '{n}' AS column_name, count({n}) AS n, min({n}) AS min_value, max({n}) AS max_value, "
        f"avg({n}) AS mean_value, CASE WHEN count({n}) >= 2 THEN stddev_samp({n}) END AS stddev_value "
        f"FROM ({mapped})" for n in exprs)


def _drift_sql() -> str:
    from conform.plans.operations import INTEGER_RULE_SQL, KEEP_SQL

    kept = " AND ".join(KEEP_SQL.format(c=f'p."{c}"') for c in PEOPLE_COLUMNS)
    return (
        "WITH rows AS (SELECT CAST(timezone('UTC', m.arrived_at) AS DATE) AS day, p.name AS given_name, "
        "CAST(" + INTEGER_RULE_SQL.format(c="p.age", t="INTEGER") + " AS VARCHAR) AS years, "
        "CASE WHEN regexp_full_match(p.birthday, '\\d{2}-\\d{2}-\\d{4}') "
        "THEN strftime(try_strptime(p.birthday, '%d-%m-%Y'), '%d-%m-%Y') END AS dob "
        "FROM people p JOIN file_manifest m ON m.file_name = p.source_file WHERE "
        + kept + "), "
        "cells AS (SELECT day, column_name, value FROM (UNPIVOT rows ON given_name, years, dob "
        "INTO NAME column_name VALUE value)), "
        "freq AS (SELECT day, column_name, value, count(*) AS n FROM cells GROUP BY ALL), "
        "shares AS (SELECT day, column_name, value, n / sum(n) OVER (PARTITION BY day, column_name) AS share "
        "FROM freq), "
        "days AS (SELECT day, lag(day) OVER (ORDER BY day) AS prev FROM (SELECT DISTINCT day FROM rows)), "
        "now AS (SELECT d.day, s.column_name, s.value, s.share FROM days d JOIN shares s ON s.day = d.day "
        "WHERE d.prev IS NOT NULL), "
        "before AS (SELECT d.day, s.column_name, s.value, s.share FROM days d JOIN shares s ON s.day = d.prev) "
        "SELECT day, column_name, value, coalesce(b.share, 0) AS share_prev, coalesce(n.share, 0) AS share_now, "
        "CASE WHEN b.share IS NULL THEN 'new' WHEN n.share IS NULL THEN 'gone' ELSE 'shift' END AS change "
        "FROM now n FULL JOIN before b USING (day, column_name, value) "
        "WHERE b.share IS NULL OR n.share IS NULL OR abs(n.share - b.share) >= 0.05"
    )


# Reference SQL (DuckDB) for the numeric summary and the day-over-day drift.
NUMERIC_COLUMN_SUMMARY_SQL = _numeric_summary_sql()
PROFILE_DRIFT_BETWEEN_DAYS_SQL = _drift_sql()
