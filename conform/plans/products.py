"""Product-history jobs over the catalogue export history.

A product appears in many exports with changing values. Rows are ordered
per product by ``modified_at``, then by the arrival time of their file, then
by file name; rows still tied are alike and interchangeable. Product ids
follow the integer rule as ``bigint`` (``' 1234'`` and ``'1234.0'`` are
product 1234); rows whose id does not convert are left out where noted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from conform.functions.blank import trim_blank
from conform.functions.convert import decimal_rule, integer_rule
from conform.operators.clean import drop_blank_rows
from conform.operators.ordered import lag_in_order, latest_per_key, running_count_in_order
from conform.plans.audits import utc_day
from conform.plans.output import checkpoint_root, materialize, output_dir
from conform.plans.pipeline import conform_rows
from conform.sources.tables import CATALOGUE_COLUMNS, load_spec, read_table

ORDER = ["modified_at", "arrived_at", "source_file"]

# The instant of the audit snapshot: 2026-04-01 00:00:00 UTC.
SNAPSHOT_AT = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def utc_instant(when: dt.datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session zone."""
    micros = int(when.timestamp()) * 1_000_000 + when.microsecond
    return F.timestamp_micros(F.lit(micros))


def product_id(c: Column) -> Column:
    return integer_rule(c, LongType())


def price(c: Column) -> Column:
    return decimal_rule(c, 10, 2)


def sku_key(c: Column) -> Column:
    """SKU compared ignoring case and surrounding white space."""
    return F.lower(trim_blank(c))


def with_arrival(spark: SparkSession, tables_dir: str, rows: DataFrame) -> DataFrame:
    """Attach each row's file arrival time (NULL for files missing from the manifest)."""
    manifest = read_table(spark, tables_dir, "file_manifest").select(
        F.col("file_name").alias("source_file"), "arrived_at")
    return rows.join(manifest, "source_file", "left")


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows after the blank rule, with ``product_id``."""
    cleaned = drop_blank_rows(read_table(spark, tables_dir, "catalogue"), CATALOGUE_COLUMNS)
    return cleaned.withColumn("product_id", product_id(F.col("id")))


def catalogue_as_of_snapshot(spark: SparkSession, tables_dir: str, at: dt.datetime = SNAPSHOT_AT) -> DataFrame:
    """Each product's latest row with ``modified_at`` at or before ``at``."""
    rows = (clean_products(spark, tables_dir)
            .where(F.col("product_id").isNotNull() & (F.col("modified_at") <= utc_instant(at)))
            .select("product_id", "modified_at", "source_file", "name",
                    price(F.col("regular_price")).alias("regular_price"),
                    integer_rule(F.col("stock"), "int").alias("stock")))
    latest = latest_per_key(with_arrival(spark, tables_dir, rows), ["product_id"], ORDER,
                            ["name", "regular_price", "stock"])
    return latest.select("product_id", "modified_at", "name", "regular_price", "stock", "source_file")


def change_history(rows: DataFrame, tracked: list[str]) -> DataFrame:
    """Validity intervals of ``tracked`` values per product (NULLs equal NULLs).

    A version starts at a product's first row and at every row whose tracked
    values differ from the previous row's. Versions are numbered with a
    bucketed running count and linked to their successor by an equi-join on
    ``(product_id, version)``, which has no hot key.
    """
    bucket = utc_day(F.col("modified_at"))
    lagged = lag_in_order(rows, ["product_id"], ORDER, tracked, bucket)
    same = [F.col(t).eqNullSafe(F.col(f"prev_{t}")) for t in tracked]
    unchanged = F.col("has_prev")
    for s in same:
        unchanged = unchanged & s
    flagged = lagged.withColumn("starts", ~unchanged)
    numbered = running_count_in_order(flagged, ["product_id"], ORDER, "starts", "version")
    versions = numbered.where("starts").select(
        "product_id", F.col("version").cast("int").alias("version"),
        F.col("modified_at").alias("valid_from"), *tracked).checkpoint()  # read twice by the self-join
    following = versions.select("product_id", (F.col("version") - 1).alias("version"),
                                F.col("valid_from").alias("valid_to"))
    return (versions.join(following, ["product_id", "version"], "left")
            .select("product_id", "version", "valid_from", "valid_to", *tracked,
                    F.col("valid_to").isNull().alias("is_current")))


HISTORY_TRACKED = ["name", "regular_price", "sale_price", "stock"]


def history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned catalogue rows with the tracked values and their file's arrival."""
    rows = (clean_products(spark, tables_dir).where(F.col("product_id").isNotNull())
            .select("product_id", "modified_at", "source_file", "name",
                    price(F.col("regular_price")).alias("regular_price"),
                    price(F.col("sale_price")).alias("sale_price"),
                    integer_rule(F.col("stock"), "int").alias("stock")))
    return with_arrival(spark, tables_dir, rows)


def extend_history(stored: DataFrame, all_rows: DataFrame, new_rows: DataFrame,
                   tracked: list[str] = HISTORY_TRACKED) -> DataFrame:
    """Extend a stored history with the rows of later exports.

    Products without new rows keep their stored versions; every product
    with new rows is rebuilt from all of its rows, so rows that arrive late
    are placed by ``modified_at`` as in a full build. The work grows with
    the products touched, not with the history.
    """
    touched = new_rows.select("product_id").distinct()
    kept = stored.join(touched, "product_id", "left_anti")
    rebuilt = change_history(all_rows.join(touched, "product_id", "left_semi"), tracked)
    return kept.unionByName(rebuilt.select(*stored.columns))


def catalogue_change_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One version per change of name, prices and stock; written as a table.

    Later exports extend the written table with :func:`extend_history`.
    """
    checkpoint_root(spark)
    history = change_history(history_rows(spark, tables_dir), HISTORY_TRACKED)
    path = output_dir(spark, "catalogue_change_history", out_dir)
    history.write.parquet(path)
    return spark.read.parquet(path)


def price_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change of a product's regular price, with old, new and relative change."""
    rows = (clean_products(spark, tables_dir)
            .select("product_id", "modified_at", "source_file", price(F.col("regular_price")).alias("price"))
            .where(F.col("product_id").isNotNull() & F.col("price").isNotNull()))
    lagged = lag_in_order(with_arrival(spark, tables_dir, rows), ["product_id"], ORDER, ["price"],
                          utc_day(F.col("modified_at")))
    changes = lagged.where(F.col("has_prev") & (F.col("price") != F.col("prev_price")))
    return changes.select(
        "product_id",
        F.col("modified_at").alias("changed_at"),
        F.col("prev_price").alias("old_price"),
        F.col("price").alias("new_price"),
        F.when(F.col("prev_price") != 0,
               (F.col("price") - F.col("prev_price")).cast("double") / F.col("prev_price").cast("double") * 100)
        .cast("double").alias("pct_change"),
    )


def product_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last export time of each product, with rows, files and id spellings."""
    rows = read_table(spark, tables_dir, "catalogue").withColumn("product_id", product_id(F.col("id")))
    return rows.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.min("modified_at").alias("first_seen"),
        F.max("modified_at").alias("last_seen"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("source_file").alias("files"),
        F.count_distinct("id").alias("id_texts"),
    )


def conflicting_sku_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs (case and edge spaces ignored) used by two or more product ids."""
    rows = (clean_products(spark, tables_dir)
            .where(F.col("sku").isNotNull() & F.col("product_id").isNotNull())
            .select(sku_key(F.col("sku")).alias("sku_key"), "product_id"))
    pairs = rows.groupBy("sku_key", "product_id").agg(F.count(F.lit(1)).alias("n"))
    return (pairs.groupBy("sku_key")
            .agg(F.sort_array(F.collect_list("product_id")).alias("product_ids"), F.sum("n").alias("rows"))
            .where(F.size("product_ids") >= 2))


PARENT_ID = r"^id:(\d+)\z"


def parent_target(parent: Column) -> tuple[Column, Column]:
    """(referenced product id, referenced SKU key) of a parent value; one is NULL."""
    by_id = F.when(parent.rlike(PARENT_ID), F.regexp_extract(parent, PARENT_ID, 1).try_cast("bigint"))
    by_sku = F.when(~parent.rlike(PARENT_ID), sku_key(parent))
    return by_id, by_sku


def dangling_parent_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parent references that name no product, by id or by SKU.

    The blank rule reads every catalogue column, so it runs once: what the exports say of ids, SKUs and
    parents, without its repeats, is written and looked up from there.
    """
    products = clean_products(spark, tables_dir).groupBy("product_id", sku_key(F.col("sku")).alias("ref_sku"), "parent")
    products = materialize(products.agg(F.count(F.lit(1)).alias("rows")), output_dir(spark, "dangling_parent_refs"))
    ids = products.where(F.col("product_id").isNotNull()).select(F.col("product_id").alias("ref_id")).distinct()
    skus = products.where(F.col("ref_sku").isNotNull()).select("ref_sku").distinct()
    refs = (products.where(F.col("parent").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("product_id", F.col("parent").alias("parent_ref")).agg(F.sum("rows").alias("rows")))
    by_id, by_sku = parent_target(F.col("parent_ref"))
    refs = refs.withColumn("ref_id", by_id).withColumn("ref_sku", by_sku)
    # A reference has one of the two keys at most, and a NULL key matches nothing.
    dangling = refs.join(ids, "ref_id", "left_anti").join(skus, "ref_sku", "left_anti")
    return dangling.select("product_id", "parent_ref", "rows")


def latest_products(spark: SparkSession, tables_dir: str, payload: list[str]) -> DataFrame:
    """Each product's latest row (no time limit): ``product_id`` plus ``payload``."""
    rows = clean_products(spark, tables_dir).where(F.col("product_id").isNotNull()).select(
        "product_id", "modified_at", "source_file", *payload)
    return latest_per_key(with_arrival(spark, tables_dir, rows), ["product_id"], ORDER, payload)


def parent_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(node, has_parent, target)`` from each product's latest parent value.

    An ``id:N`` parent resolves to product N when it exists; any other value
    resolves to the products whose SKU matches it (case and edge spaces
    ignored), the smallest id when several do.
    """
    products = clean_products(spark, tables_dir)
    ids = products.where(F.col("product_id").isNotNull()).select(F.col("product_id").alias("ref_id")).distinct()
    skus = (products.where(F.col("sku").isNotNull() & F.col("product_id").isNotNull())
            .groupBy(sku_key(F.col("sku")).alias("ref_sku")).agg(F.min("product_id").alias("sku_target")))
    latest = latest_products(spark, tables_dir, ["parent"])
    by_id, by_sku = parent_target(F.col("parent"))
    refs = latest.withColumn("ref_id", by_id).withColumn("ref_sku", by_sku)
    refs = (refs.join(ids.withColumn("id_ok", F.lit(True)), "ref_id", "left")
            .join(skus, "ref_sku", "left"))
    target = F.when(F.col("id_ok"), F.col("ref_id")).otherwise(F.col("sku_target"))
    return refs.select(F.col("product_id").alias("node"), F.col("parent").isNotNull().alias("has_parent"),
                       target.alias("target"))


def parent_chain_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Root, depth and status of every product's parent chain."""
    from conform.operators.graph import follow_parents
    from conform.plans.output import checkpoint_root

    checkpoint_root(spark)
    return follow_parents(parent_links(spark, tables_dir).checkpoint())


def list_items(c: Column) -> Column:
    """Comma-separated items, each trimmed, empty items dropped."""
    return F.filter(F.transform(F.split(c, ","), lambda x: trim_blank(x)), lambda x: x != "")


def grouped_product_closure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product a grouped product contains, directly or through nested groups."""
    from conform.operators.graph import transitive_members
    from conform.plans.output import checkpoint_root

    checkpoint_root(spark)
    latest = latest_products(spark, tables_dir, ["type", "sku", "grouped_products"])
    groups = latest.where(F.array_contains(list_items(F.col("type")), "grouped"))
    wanted = groups.select(F.col("product_id").alias("group_id"),
                           F.explode(list_items(F.col("grouped_products"))).alias("member_sku"))
    by_sku = latest.where(F.col("sku").isNotNull()).select(
        sku_key(F.col("sku")).alias("member_key"), F.col("product_id").alias("member_id"))
    edges = wanted.join(by_sku, F.lower(F.col("member_sku")) == F.col("member_key")).select("group_id", "member_id")
    return transitive_members(edges)


def category_levels(path: Column) -> Column:
    """Levels of one ``A > B`` path: trimmed, lower-cased, empty levels dropped."""
    return F.filter(F.transform(F.split(path, ">"), lambda x: F.lower(trim_blank(x))), lambda x: x != "")


def category_label(categories: Column) -> Column:
    """The first path of ``categories`` written ``a > b``; NULL when it has no level."""
    levels = category_levels(F.split(categories, ",").getItem(0))
    return F.when(F.size(levels) > 0, F.array_join(levels, " > "))


def category_path_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products and rows under every node of the category tree, leaves rolled up."""
    rows = clean_products(spark, tables_dir).where(F.col("categories").isNotNull())
    paths = F.filter(F.transform(F.split("categories", ","), category_levels), lambda p: F.size(p) > 0)
    prefixes = F.transform(paths, lambda p: F.transform(
        F.sequence(F.lit(1), F.size(p)), lambda i: F.array_join(F.slice(p, 1, i), " > ")))
    nodes = rows.select("product_id", F.explode(F.array_distinct(F.flatten(prefixes))).alias("path"))
    return nodes.groupBy("path").agg(
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("rows"),
    ).select("path", (F.size(F.split("path", " > ")).cast("int")).alias("depth"), "products", "rows")


def list_column_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per product, attribute and value of the comma-list attribute columns."""
    rows = clean_products(spark, tables_dir).where(F.col("product_id").isNotNull())
    def attribute_pairs(n: int) -> Column:
        name = trim_blank(F.col(f"attribute_{n}_name"))
        values = list_items(F.col(f"attribute_{n}_values"))
        pairs = F.transform(values, lambda v: F.struct(name.alias("attribute"), v.alias("value")))
        return F.when(F.col(f"attribute_{n}_name").isNotNull(), pairs)

    pairs = [attribute_pairs(n) for n in (1, 2)]
    items = F.concat(*[F.coalesce(p, F.array().cast("array<struct<attribute:string,value:string>>")) for p in pairs])
    exploded = rows.select("product_id", F.inline(F.array_distinct(items)))
    return exploded.groupBy("product_id", "attribute", "value").agg(F.count(F.lit(1)).alias("rows"))


HOST = r"(?i)^https?://([^/?#]*)"


def image_host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image links per host (NULL for links without an http(s) scheme)."""
    rows = clean_products(spark, tables_dir)
    links = rows.select("product_id", F.explode(list_items(F.col("images"))).alias("link"))
    host = F.when(F.col("link").rlike(HOST), F.lower(F.regexp_extract("link", HOST, 1)))
    return links.groupBy(host.alias("host")).agg(
        F.count(F.lit(1)).alias("links"),
        F.count_distinct("link").alias("distinct_links"),
        F.count_distinct("product_id").alias("products"),
    )


def price_outliers_by_category(spark: SparkSession, tables_dir: str, threshold: float = 5.0) -> DataFrame:
    """Prices more than ``threshold`` median absolute deviations from their category median."""
    triples = (clean_products(spark, tables_dir)
               .select(category_label(F.col("categories")).alias("category"), "product_id",
                       price(F.col("regular_price")).alias("regular_price"))
               .where(F.col("category").isNotNull() & F.col("product_id").isNotNull()
                      & F.col("regular_price").isNotNull())
               .distinct())
    x = F.col("regular_price").cast("double")
    medians = triples.groupBy("category").agg(F.percentile(x, 0.5).alias("median_price"))
    spread = (triples.join(medians, "category")
              .withColumn("dev", F.abs(x - F.col("median_price"))))
    mads = spread.groupBy("category").agg(F.percentile("dev", 0.5).alias("mad"))
    flagged = spread.join(mads, "category").where((F.col("mad") > 0) & (F.col("dev") > threshold * F.col("mad")))
    return flagged.select("category", "product_id", "regular_price",
                          F.col("median_price").cast("double").alias("median_price"),
                          (F.col("dev") / F.col("mad")).cast("double").alias("score"))


UPSERT_COLUMNS = ["product_id", "sku", "type", "published", "in_stock", "stock", "regular_price", "sale_price",
                  "length_in", "sale_from", "categories", "position", "download_limit", "modified_at"]


def merge_latest(current: DataFrame | None, incoming: DataFrame, payload: list[str]) -> DataFrame:
    """Upsert ``incoming`` rows into ``current`` by ``product_id``: the newer row wins.

    Newer means greater ``(modified_at, arrived_at, source_file)``, so
    merging files in any order or grouping gives the same table, and a late
    file never replaces newer state.
    """
    cols = ["product_id", *ORDER, *[p for p in payload if p not in ("product_id", *ORDER)]]
    both = incoming.select(*cols) if current is None else current.select(*cols).unionByName(incoming.select(*cols))
    return latest_per_key(both, ["product_id"], ORDER, [c for c in cols if c not in ("product_id", *ORDER)])


def catalogue_latest_upsert(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            batches: int = 2) -> DataFrame:
    """Merge spec-4 catalogue rows into a product table, files in arrival order.

    Files are split into ``batches`` groups by arrival; each group is merged
    into the stored table, written as a new table version. The result does
    not depend on the grouping.
    """
    _, rules = load_spec(spark, tables_dir, 4)
    mapped = conform_rows(read_table(spark, tables_dir, "catalogue"), rules, CATALOGUE_COLUMNS,
                          keep=["source_file", "modified_at"]).where(F.col("product_id").isNotNull())
    rows = with_arrival(spark, tables_dir, mapped)
    # Arrival-order groups from approximate quantiles of arrival time: a few
    # cut points come to the driver instead of ranking every file in one task.
    arrivals = read_table(spark, tables_dir, "file_manifest").select(F.unix_micros("arrived_at").alias("t"))
    cuts = (sorted(set(arrivals.approxQuantile("t", [i / batches for i in range(1, batches)], 0.001)))
            if batches > 1 else [])
    arrival = F.unix_micros("arrived_at")
    batch = F.lit(1)
    for i, cut in enumerate(cuts, start=2):
        batch = F.when(arrival > F.lit(int(cut)), F.lit(i)).otherwise(batch)
    rows = rows.withColumn("batch", F.when(F.col("arrived_at").isNull(), F.lit(len(cuts) + 1)).otherwise(batch))
    batches = len(cuts) + 1
    base = output_dir(spark, "catalogue_latest_upsert", out_dir)
    # The mapped rows are written once, by arrival group; each merge reads its group only.
    rows.write.partitionBy("batch").parquet(f"{base}/incoming")
    staged = spark.read.parquet(f"{base}/incoming")
    payload = [c for c in UPSERT_COLUMNS if c not in ("product_id", "modified_at")]
    current = None
    for b in range(1, batches + 1):
        merged = merge_latest(current, staged.where(F.col("batch") == b), payload)
        path = f"{base}/v{b:05d}"
        merged.write.parquet(path)
        current = spark.read.parquet(path)
    return current.select(*UPSERT_COLUMNS)



# Reference SQL (DuckDB) for some product jobs; the test suite compares the two.

def _clean_products_sql() -> str:
    from conform.plans.operations import INTEGER_RULE_SQL, keep_all_sql

    return ("SELECT *, " + INTEGER_RULE_SQL.format(c="id", t="BIGINT") + " AS product_id FROM catalogue WHERE "
            + keep_all_sql(CATALOGUE_COLUMNS))


def _trim_sql(c: str) -> str:
    from conform.plans.operations import TRIM_SQL

    return TRIM_SQL.format(c=c)


CONFLICTING_SKU_IDS_SQL = (
    "WITH p AS (SELECT lower(" + _trim_sql("sku") + ") AS sku_key, product_id FROM ("
    + _clean_products_sql() + ") WHERE sku IS NOT NULL AND product_id IS NOT NULL) "
    "SELECT sku_key, list_sort(list(DISTINCT product_id)) AS product_ids, count(*) AS rows FROM p "
    "GROUP BY sku_key HAVING count(DISTINCT product_id) >= 2"
)

IMAGE_HOST_COUNTS_SQL = (
    "WITH l AS (SELECT product_id, " + _trim_sql("link") + " AS link FROM (SELECT product_id, "
    "unnest(string_split(images, ',')) AS link FROM (" + _clean_products_sql() + "))) "
    "SELECT CASE WHEN regexp_matches(link, '(?i)^https?://') "
    "THEN lower(regexp_extract(link, '(?i)^https?://([^/?#]*)', 1)) END AS host, count(*) AS links, "
    "count(DISTINCT link) AS distinct_links, count(DISTINCT product_id) AS products "
    "FROM l WHERE link <> '' GROUP BY host"
)

LIST_COLUMN_EXPLODE_SQL = (
    "WITH c AS (" + _clean_products_sql() + "), a AS ("
    + " UNION ALL ".join(
        f"SELECT product_id, {_trim_sql(f'attribute_{n}_name')} AS attribute, "
        f"unnest(string_split(attribute_{n}_values, ',')) AS v FROM c "
        f"WHERE attribute_{n}_name IS NOT NULL AND product_id IS NOT NULL" for n in (1, 2))
    + ") SELECT product_id, attribute, " + _trim_sql("v") + " AS value, count(*) AS rows FROM a "
    "WHERE " + _trim_sql("v") + " <> '' GROUP BY product_id, attribute, value"
)

CATEGORY_PATH_COUNTS_SQL = (
    "WITH c AS (SELECT product_id, list_filter(list_transform(string_split(categories, ','), "
    "lambda p: list_filter(list_transform(string_split(p, '>'), lambda x: lower(" + _trim_sql("x") + ")), "
    "lambda x: x <> '')), lambda p: len(p) > 0) AS paths FROM (" + _clean_products_sql() + ") "
    "WHERE categories IS NOT NULL), n AS (SELECT product_id, unnest(list_distinct(flatten("
    "list_transform(paths, lambda p: list_transform(range(1, len(p) + 1), lambda i: array_to_string(p[1:i], ' > '))))))"
    " AS path FROM c) "
    "SELECT path, CAST(len(string_split(path, ' > ')) AS INTEGER) AS depth, "
    "count(DISTINCT product_id) AS products, count(*) AS rows FROM n GROUP BY path"
)


def _history_sql() -> str:
    from conform.plans.operations import INTEGER_RULE_SQL, NUMBER_RULE_SQL, keep_all_sql

    price_sql = "TRY_CAST(" + NUMBER_RULE_SQL + " AS DECIMAL(10,2))"
    order = "modified_at, arrived_at NULLS FIRST, source_file"
    return (
        "WITH r AS (SELECT " + INTEGER_RULE_SQL.format(c="id", t="BIGINT") + " AS product_id, c.modified_at, "
        "m.arrived_at, c.source_file, c.name, " + price_sql.format(c="regular_price") + " AS regular_price, "
        + price_sql.format(c="sale_price") + " AS sale_price, " + INTEGER_RULE_SQL.format(c="stock", t="INTEGER")
        + " AS stock FROM catalogue c LEFT JOIN file_manifest m ON m.file_name = c.source_file WHERE "
        + keep_all_sql(CATALOGUE_COLUMNS) + "), "
        "f AS (SELECT *, (row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w "
        "OR regular_price IS DISTINCT FROM lag(regular_price) OVER w "
        "OR sale_price IS DISTINCT FROM lag(sale_price) OVER w OR stock IS DISTINCT FROM lag(stock) OVER w) AS starts "
        f"FROM r WHERE product_id IS NOT NULL WINDOW w AS (PARTITION BY product_id ORDER BY {order})), "
        f"v AS (SELECT *, CAST(sum(CAST(starts AS INTEGER)) OVER (PARTITION BY product_id ORDER BY {order} "
        "ROWS UNBOUNDED PRECEDING) AS INTEGER) AS version FROM f) "
        "SELECT product_id, version, modified_at AS valid_from, lead(modified_at) OVER "
        "(PARTITION BY product_id ORDER BY version) AS valid_to, name, regular_price, sale_price, stock, "
        "lead(modified_at) OVER (PARTITION BY product_id ORDER BY version) IS NULL AS is_current "
        "FROM v WHERE starts"
    )


# Reference SQL (DuckDB) for the change history, used by the test suite.
CATALOGUE_CHANGE_HISTORY_SQL = _history_sql()


def _price_changes_sql() -> str:
    from conform.plans.operations import INTEGER_RULE_SQL, NUMBER_RULE_SQL, keep_all_sql

    order = "modified_at, arrived_at NULLS FIRST, source_file"
    return (
        "WITH r AS (SELECT " + INTEGER_RULE_SQL.format(c="id", t="BIGINT") + " AS product_id, c.modified_at, "
        "m.arrived_at, c.source_file, TRY_CAST(" + NUMBER_RULE_SQL.format(c="regular_price")
        + " AS DECIMAL(10,2)) AS price FROM catalogue c LEFT JOIN file_manifest m ON m.file_name = c.source_file "
        "WHERE " + keep_all_sql(CATALOGUE_COLUMNS) + "), "
        f"l AS (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY {order}) AS old_price FROM r "
        "WHERE product_id IS NOT NULL AND price IS NOT NULL) "
        "SELECT product_id, modified_at AS changed_at, old_price, price AS new_price, "
        "CASE WHEN old_price <> 0 THEN CAST(price - old_price AS DOUBLE) / CAST(old_price AS DOUBLE) * 100 END "
        "AS pct_change FROM l WHERE old_price IS NOT NULL AND price <> old_price"
    )


def _snapshot_sql() -> str:
    from conform.plans.operations import INTEGER_RULE_SQL, NUMBER_RULE_SQL, keep_all_sql

    return (
        "WITH r AS (SELECT " + INTEGER_RULE_SQL.format(c="id", t="BIGINT") + " AS product_id, c.modified_at, "
        "m.arrived_at, c.source_file, c.name, TRY_CAST(" + NUMBER_RULE_SQL.format(c="regular_price")
        + " AS DECIMAL(10,2)) AS regular_price, " + INTEGER_RULE_SQL.format(c="stock", t="INTEGER")
        + " AS stock FROM catalogue c LEFT JOIN file_manifest m ON m.file_name = c.source_file WHERE "
        + keep_all_sql(CATALOGUE_COLUMNS) + " AND c.modified_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00') "
        "SELECT product_id, modified_at, name, regular_price, stock, source_file FROM (SELECT *, row_number() OVER "
        "(PARTITION BY product_id ORDER BY modified_at DESC, arrived_at DESC NULLS LAST, source_file DESC) AS k "
        "FROM r WHERE product_id IS NOT NULL) WHERE k = 1"
    )


# Reference SQL (DuckDB) for price changes and the snapshot, used by the test suite.
PRICE_CHANGE_EVENTS_SQL = _price_changes_sql()
CATALOGUE_AS_OF_SNAPSHOT_SQL = _snapshot_sql()


def _dangling_sql() -> str:
    clean = _clean_products_sql()
    key = "lower(" + _trim_sql("{c}") + ")"
    return (
        f"WITH c AS ({clean}), refs AS (SELECT product_id, parent AS parent_ref, count(*) AS rows FROM c "
        "WHERE parent IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id, parent) "
        "SELECT product_id, parent_ref, rows FROM refs WHERE CASE "
        "WHEN regexp_full_match(parent_ref, 'id:\\d+') THEN NOT EXISTS (SELECT 1 FROM c WHERE c.product_id = "
        "TRY_CAST(substr(parent_ref, 4) AS BIGINT)) "
        "ELSE NOT EXISTS (SELECT 1 FROM c WHERE c.sku IS NOT NULL AND " + key.format(c="c.sku")
        + " = " + key.format(c="parent_ref") + ") END"
    )


def _first_last_sql() -> str:
    from conform.plans.operations import INTEGER_RULE_SQL

    return (
        "SELECT product_id, min(modified_at) AS first_seen, max(modified_at) AS last_seen, count(*) AS rows, "
        "count(DISTINCT source_file) AS files, count(DISTINCT id) AS id_texts FROM (SELECT *, "
        + INTEGER_RULE_SQL.format(c="id", t="BIGINT") + " AS product_id FROM catalogue) "
        "WHERE product_id IS NOT NULL GROUP BY product_id"
    )


# Reference SQL (DuckDB) for parent references and first/last appearances.
DANGLING_PARENT_REFS_SQL = _dangling_sql()
PRODUCT_FIRST_LAST_SEEN_SQL = _first_last_sql()
