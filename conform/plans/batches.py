"""Conforming landed files by the spec their manifest names.

Specs are validated on the driver before any data job. A rows-file is
conformable when its spec is valid and every source column the spec names
is in its layout's export header; otherwise it is rejected and nothing of
it is written. Conformable files are cleaned by the blank rule over the
export columns and mapped by their spec; mapped rows of each spec go to
their own table with ``file_name``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from conform.operators.clean import col, keep_predicate
from conform.operators.mapping import convert
from conform.operators.profile import profile_columns
from conform.plans.audits import utc_day
from conform.plans.output import attempt_name, checkpoint_root, materialize, output_dir, read_parquet_or_none
from conform.plans.pipeline import conform_rows
from conform.plans.spec import Rule, check_spec
from conform.sources.tables import LAYOUT_COLUMNS, load_spec, read_table, spec_texts

# Every batch takes some jobs of its own, so a run over all landed files takes at most so many, unless a size is given.
MOST_BATCHES = 8


def spec_checks(spark: SparkSession, tables_dir: str) -> dict[int, tuple[str, list[Rule] | None, str | None]]:
    """{spec_id: (layout, rules or None, error)} for every spec."""
    out = {}
    for spec_id, layout, text in spec_texts(spark, tables_dir):
        rules, error = check_spec(text, LAYOUT_COLUMNS.get(layout, []))
        out[spec_id] = (layout, rules, error)
    return out


def file_plan(spark: SparkSession, tables_dir: str, files: DataFrame) -> tuple[DataFrame, dict]:
    """Attach ``status`` and ``reason`` to manifest rows-files; also return the spec checks."""
    checks = spec_checks(spark, tables_dir)
    rows = []
    for spec_id, (spec_layout, rules, error) in checks.items():
        for layout, columns in LAYOUT_COLUMNS.items():
            if rules is None:
                reason = f"spec {spec_id} is invalid: {error}"
            else:
                absent = [r.source for r in rules if r.source not in columns]
                reason = (f"spec {spec_id} names columns absent from the {layout} layout: {absent}"
                          if absent else None)
            rows.append((spec_id, layout, reason))
    verdicts = spark.createDataFrame(rows, "spec_id bigint, layout string, reason string").withColumn("checked", F.lit(True))
    planned = files.join(F.broadcast(verdicts), ["spec_id", "layout"], "left")
    # A file that names no stored spec, or whose layout isn't known, has no verdict.
    unknown = F.concat(F.lit("no spec "), F.coalesce(F.col("spec_id").cast("string"), F.lit("id")),
                       F.lit(" for layout "), F.coalesce("layout", F.lit("unknown")))
    planned = planned.withColumn("reason", F.when(F.col("checked"), F.col("reason")).otherwise(unknown)).drop("checked")
    return planned.withColumn("status", F.when(F.col("reason").isNull(), "ok").otherwise("rejected")), checks


def rows_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (read_table(spark, tables_dir, "file_manifest").where(F.col("stored_as") == "rows")
            .select("file_name", "layout", "spec_id", "arrived_at"))


def usable_specs(planned: DataFrame, *by: str) -> list[tuple]:
    """The different ``(*by, spec_id, layout)`` of conformable files."""
    pairs = planned.where(F.col("status") == "ok").select(*by, "spec_id", "layout").distinct()
    return sorted(tuple(r) for r in pairs.collect())


def stage_rows(spark: SparkSession, tables_dir: str, planned: DataFrame, checks: dict, pairs: list[tuple[int, str]],
               path: str, *by: str) -> dict[str, DataFrame]:
    """{layout: rows of the planned files}, written to ``path`` with one scan of each layout table.

    Rows have their spec, their blank verdict and only the columns that the specs of ``pairs`` read. They are
    partitioned by the plan's columns ``by`` and by spec.
    """
    staged = {}
    for layout, columns in LAYOUT_COLUMNS.items():
        table = read_table(spark, tables_dir, layout)
        wanted = planned.where(F.col("layout") == layout).select(
            F.col("file_name").alias("source_file"), *by, F.when(F.col("status") == "ok", F.col("spec_id")).alias("_spec"))
        needed = sorted({r.source for sid, lay in pairs if lay == layout for r in checks[sid][1]})
        # Only rows of the given files get the blank test.
        rows = table.join(wanted, "source_file").select(
            "source_file", keep_predicate(table, columns).alias("_kept"), *[col(c) for c in needed], *by, "_spec")
        rows.write.partitionBy(*by, "_spec").parquet(f"{path}/layout={layout}")
        staged[layout] = spark.read.schema(rows.schema).parquet(f"{path}/layout={layout}")
    return staged


def map_staged(planned: DataFrame, checks: dict, pairs: list[tuple[int, str]], staged: dict[str, DataFrame],
               out_base: str) -> DataFrame:
    """Write mapped rows per spec, and rejected files, under ``out_base``; return what ``conform_files`` does."""
    for spec_id, layout in pairs:
        rows = staged[layout].where((F.col("_spec") == spec_id) & F.col("_kept"))
        mapped = conform_rows(rows, checks[spec_id][1], [], keep=["source_file"]).withColumnRenamed("source_file", "file_name")
        mapped.write.parquet(f"{out_base}/spec_{spec_id}/layout={layout}")
    planned.where(F.col("status") == "rejected").select("file_name", "spec_id", "reason") \
        .write.parquet(f"{out_base}/rejected")
    counts = [rows.groupBy(F.col("source_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if("_kept").alias("rows_kept")) for rows in staged.values()]
    joined = planned.join(counts[0].unionByName(counts[1]), "file_name", "left")
    return joined.select(
        "file_name", "spec_id", "arrived_at", "status",
        F.coalesce("rows_in", F.lit(0)).cast("bigint").alias("rows_in"),
        F.when(F.col("status") == "ok", F.coalesce("rows_kept", F.lit(0))).cast("bigint").alias("rows_kept"),
    )


def conform_files(spark: SparkSession, tables_dir: str, files: DataFrame, out_base: str) -> DataFrame:
    """Conform the given manifest rows-files; write mapped rows per spec under ``out_base``.

    Returns ``(file_name, spec_id, arrived_at, status, rows_in, rows_kept)``.
    Rejected files are written with their reason to ``out_base/rejected``.

    Each layout table is scanned once, to write the files' rows to
    ``out_base/staged``; every spec's mapping then reads only its own
    partition. Row counts per file come from the staged rows.
    """
    checkpoint_root(spark)
    planned, checks = file_plan(spark, tables_dir, files)
    # Written rather than checkpointed, so that Spark knows how small the file list is.
    planned = materialize(planned, f"{out_base}/plan")
    pairs = usable_specs(planned)
    staged = stage_rows(spark, tables_dir, planned, checks, pairs, f"{out_base}/staged")
    return map_staged(planned, checks, pairs, staged, out_base)


def landed_batch_conform(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conform every landed rows-file with its manifest spec; one outcome row per file."""
    base = output_dir(spark, "landed_batch_conform", out_dir)
    result = conform_files(spark, tables_dir, rows_files(spark, tables_dir), base)
    result.write.parquet(f"{base}/outcomes")
    return spark.read.parquet(f"{base}/outcomes").drop("arrived_at")


def committed_files(spark: SparkSession, base: str) -> DataFrame | None:
    """The commit record: files of every committed batch, or None before the first."""
    record = read_parquet_or_none(spark, f"{base}/commits")
    return None if record is None else record.drop("attempt")


def split_batches(pending: DataFrame, size: int, most: int | None, path: str) -> DataFrame:
    """``pending`` files in arrival order with ``_batch``, from 0, for up to ``most`` batches of ``size``.

    A name that an earlier batch has isn't taken again.
    """
    spark, number = pending.sparkSession, 0
    while most is None or number < most:
        rest = pending
        if number:
            rest = pending.join(spark.read.parquet(path).select("file_name"), "file_name", "left_anti")
        files = materialize(rest.orderBy("arrived_at", "file_name").limit(size), f"{path}/_batch={number}")
        number += 1
        if files.count() < size:
            break
    return spark.read.parquet(path)


def conform_incrementally(spark: SparkSession, tables_dir: str, out_dir: str, batch_files: int | None = None,
                          max_batches: int | None = None) -> DataFrame | None:
    """Conform pending rows-files in arrival order, ``batch_files`` per batch.

    By default a batch takes 16 files, or an eighth of all landed ones if these are more.

    The rows of all these files are staged first, by batch, so that the
    layout tables are scanned once for a run and not for every batch.
    Each batch attempt writes its mapped rows into a fresh attempt folder,
    then appends its files, with that folder, to the commit record. Only
    folders named by the record are ever read, so an attempt stopped half
    way is invisible and the batch is simply redone. A restart reads the
    record, skips committed files and continues; a file that arrives late
    is pending at the next run whatever its arrival time. Returns the
    commit record.
    """
    import uuid

    checkpoint_root(spark)
    size = batch_files or max(16, -(-rows_files(spark, tables_dir).count() // MOST_BATCHES))
    done = 0
    while max_batches is None or done < max_batches:
        committed = committed_files(spark, out_dir)
        pending = rows_files(spark, tables_dir)
        batch_id = 1
        if committed is not None:
            pending = pending.join(committed.select("file_name"), "file_name", "left_anti")
            batch_id = committed.agg(F.max("batch_id")).first()[0] + 1
        if pending.isEmpty():
            break
        run = f"{out_dir}/runs/{attempt_name()}"
        files = split_batches(pending, size, None if max_batches is None else max_batches - done, f"{run}/files")
        planned, checks = file_plan(spark, tables_dir, files)
        planned.write.partitionBy("_batch").parquet(f"{run}/plan")
        planned = spark.read.parquet(f"{run}/plan")
        found = usable_specs(planned, "_batch")
        staged = stage_rows(spark, tables_dir, planned, checks, [pair for _, *pair in found], f"{run}/staged", "_batch")
        for number in sorted(r[0] for r in planned.select("_batch").distinct().collect()):
            own = F.col("_batch") == number
            attempt = f"{out_dir}/batches/batch={batch_id:06d}/attempt={uuid.uuid4().hex[:12]}"
            result = map_staged(planned.where(own), checks, [tuple(pair) for n, *pair in found if n == number],
                                {layout: rows.where(own) for layout, rows in staged.items()}, attempt)
            # One file in a folder of its own: a stop leaves either the whole record or nothing that is read.
            (result.withColumn("batch_id", F.lit(batch_id)).withColumn("data_path", F.lit(attempt))
             .coalesce(1).write.parquet(f"{out_dir}/commits/batch={batch_id:06d}/{attempt_name()}"))
            batch_id += 1
            done += 1
    return committed_files(spark, out_dir)


def committed_mapped(spark: SparkSession, out_dir: str, spec_id: int) -> DataFrame | None:
    """Mapped rows of one spec from committed batches only."""
    record = committed_files(spark, out_dir)
    if record is None:
        return None
    paths = sorted({r.data_path for r in record.where(F.col("status") == "ok").select("data_path").collect()})
    tables = [read_parquet_or_none(spark, f"{p}/spec_{spec_id}") for p in paths]
    tables = [t for t in tables if t is not None]
    if not tables:
        return None
    out = tables[0]
    for t in tables[1:]:
        out = out.unionByName(t)
    return out


def conform_restart_resume(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           batch_files: int | None = None) -> DataFrame:
    """Run the incremental conform job to the end; return the final commit record."""
    base = output_dir(spark, "conform_restart_resume", out_dir)
    record = conform_incrementally(spark, tables_dir, base, batch_files)
    return record.select("file_name", "arrived_at", "status", "rows_kept")


def file_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in, blank-dropped, repeats, conversion failures and NULL cells per conformable file.

    Each layout table is scanned once. Identical rows (exact match over
    every column) are grouped first; every spec's measures are then
    evaluated once per distinct row, chosen by the row's spec with a
    ``CASE``, and weighted by the row's count, so repeats cost nothing extra.
    """
    planned, checks = file_plan(spark, tables_dir, rows_files(spark, tables_dir))
    ok = planned.where(F.col("status") == "ok").select("file_name", "spec_id", "layout").checkpoint()
    parts = []
    for layout, columns in LAYOUT_COLUMNS.items():
        specs = {sid: rules for sid, (_, rules, _) in checks.items()
                 if rules is not None and all(r.source in columns for r in rules)}
        if not specs:
            continue
        table = read_table(spark, tables_dir, layout)
        files = ok.where(F.col("layout") == layout).select(F.col("file_name").alias("source_file"), "spec_id")
        rows = table.join(files, "source_file")
        distinct = rows.groupBy(*[col(c) for c in rows.columns]).agg(F.count(F.lit(1)).alias("n"))
        kept = keep_predicate(table, columns)
        failures, nulls = F.lit(0), F.lit(0)
        for sid, rules in specs.items():
            outputs = [(col(r.source), convert(col(r.source), r)) for r in rules]
            spec_failures = sum((F.when(s.isNotNull() & o.isNull(), 1).otherwise(0) for s, o in outputs), F.lit(0))
            spec_nulls = sum((F.when(o.isNull(), 1).otherwise(0) for _, o in outputs), F.lit(0))
            failures = F.when(F.col("spec_id") == sid, spec_failures).otherwise(failures)
            nulls = F.when(F.col("spec_id") == sid, spec_nulls).otherwise(nulls)
        n = F.col("n")
        parts.append(distinct.groupBy(F.col("source_file").alias("file_name")).agg(
            F.sum(n).alias("rows_in"),
            F.sum(F.when(~kept, n).otherwise(0)).alias("blank_dropped"),
            (F.sum(n) - F.count(F.lit(1))).alias("repeat_rows"),
            F.sum(F.when(kept, n * failures).otherwise(0)).alias("cast_failures"),
            F.sum(F.when(kept, n * nulls).otherwise(0)).alias("null_cells"),
        ))
    measures = parts[0]
    for p in parts[1:]:
        measures = measures.unionByName(p)
    out = ok.select("file_name", "spec_id").join(measures, "file_name", "left")
    return out.select("file_name", "spec_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                                ("rows_in", "blank_dropped", "repeat_rows", "cast_failures", "null_cells")])


def people_spec1_by_file(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[Rule]]:
    _, rules = load_spec(spark, tables_dir, 1)
    mapped = conform_rows(read_table(spark, tables_dir, "people"), rules, LAYOUT_COLUMNS["people"],
                          keep=["source_file"])
    return mapped, rules


def merge_profile(stored: DataFrame | None, addition: DataFrame) -> DataFrame:
    """Add an addition's ``(column_name, value, value_count, files)`` to the stored profile."""
    both = addition if stored is None else stored.unionByName(addition)
    return both.groupBy("column_name", "value").agg(
        F.sum("value_count").alias("value_count"), F.sum("files").alias("files"))


def add_files_to_profile(spark: SparkSession, tables_dir: str, base: str, files: list[str]) -> DataFrame:
    """Merge the spec-1 value counts of ``files`` into the stored people profile at ``base``.

    The merged-file log is checked first: a file merged before is refused.
    Each merge writes the new profile into a fresh folder and then logs its
    files with that folder; the log names the current profile, so a merge
    stopped before its log entry leaves the stored profile unchanged.
    """
    log = committed_log(spark, base)
    if log is not None:
        again = log.where(F.col("source_file").isin(files)).select("source_file").collect()
        if again:
            raise ValueError(f"files already merged: {sorted(r.source_file for r in again)}")
        last = log.agg(F.max(F.struct("version", "profile_path"))).first()[0]
        version, stored = last.version + 1, spark.read.parquet(last.profile_path)
    else:
        version, stored = 1, None
    mapped, rules = people_spec1_by_file(spark, tables_dir)
    new_rows = mapped.where(F.col("source_file").isin(files))
    per_file = profile_columns(new_rows, [r.name for r in rules], by=["source_file"])
    addition = per_file.groupBy("column_name", "value").agg(
        F.sum("value_count").alias("value_count"), F.count(F.lit(1)).alias("files"))
    merged = merge_profile(stored, addition)
    path = f"{base}/profile/v={version:06d}/{attempt_name()}"
    merged.write.parquet(path)
    spark.createDataFrame([(f, version, path) for f in files], "source_file string, version int, profile_path string") \
        .coalesce(1).write.mode("append").parquet(f"{base}/merged_files")
    return spark.read.parquet(path)


def committed_log(spark: SparkSession, base: str) -> DataFrame | None:
    return read_parquet_or_none(spark, f"{base}/merged_files")


def profile_merge_incremental(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                              groups: int = 2) -> DataFrame:
    """Build the people profile by merging files in arrival order, ``groups`` additions.

    Files are the people rows' source files in manifest arrival order;
    files missing from the manifest come last.
    """
    base = output_dir(spark, "profile_merge_incremental", out_dir)
    manifest = read_table(spark, tables_dir, "file_manifest").select(
        F.col("file_name").alias("source_file"), "arrived_at")
    sources = read_table(spark, tables_dir, "people").select("source_file").distinct()
    ordered = [r.source_file for r in sources.join(manifest, "source_file", "left")
               .orderBy(F.col("arrived_at").asc_nulls_last(), "source_file").collect()]
    size = max(1, -(-len(ordered) // groups))
    profile = None
    for start in range(0, len(ordered), size):
        profile = add_files_to_profile(spark, tables_dir, base, ordered[start:start + size])
    return profile


def profile_drift_between_days(spark: SparkSession, tables_dir: str, threshold: float = 0.05) -> DataFrame:
    """Value shares of spec-1 people columns, each arrival day against the previous one."""
    mapped, rules = people_spec1_by_file(spark, tables_dir)
    days = read_table(spark, tables_dir, "file_manifest").select(
        F.col("file_name").alias("source_file"), utc_day(F.col("arrived_at")).alias("day"))
    rows = mapped.join(days, "source_file")
    freq = profile_columns(rows, [r.name for r in rules], by=["day"])
    totals = freq.groupBy("day", "column_name").agg(F.sum("value_count").alias("non_null"))
    shares = freq.join(totals, ["day", "column_name"]).select(
        "day", "column_name", "value", (F.col("value_count") / F.col("non_null")).alias("share"))
    day_list = rows.select("day").distinct()
    chain = day_list.select(F.col("day").alias("prev_day"),
                            F.lead("day").over(Window.orderBy("day")).alias("day")).where(F.col("day").isNotNull())
    now = shares.join(chain, "day").select("day", "column_name", "value", F.col("share").alias("share_now"))
    before = shares.join(chain.withColumnRenamed("day", "next_day"), shares["day"] == F.col("prev_day")).select(
        F.col("next_day").alias("day"), "column_name", "value", F.col("share").alias("share_prev"))
    both = now.join(before, ["day", "column_name", "value"], "full")
    change = (F.when(F.col("share_prev").isNull(), "new").when(F.col("share_now").isNull(), "gone")
              .when(F.abs(F.col("share_now") - F.col("share_prev")) >= threshold, "shift"))
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "day", "column_name", "value",
        F.coalesce("share_prev", F.lit(0.0)).cast("double").alias("share_prev"),
        F.coalesce("share_now", F.lit(0.0)).cast("double").alias("share_now"),
        "change")
