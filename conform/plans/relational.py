"""The wide catalogue export as linked tables that a shop database can load."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from conform.functions.blank import trim_blank
from conform.plans.output import materialize, output_dir
from conform.plans.products import PARENT_ID, latest_products, list_items, parent_target
from conform.sources.tables import CATALOGUE_COLUMNS

LISTS = ["categories", "tags", "images", "grouped_products", "upsells", "cross_sells"]
REFERENCES = ["parent", "grouped_products", "upsells", "cross_sells"]


def _items(column: str) -> Column:
    """The items of a column with their places; none for null."""
    values = list_items(F.col(column)) if column in LISTS else F.filter(F.array(trim_blank(F.col(column))), lambda v: v != "")
    items = F.transform(values, lambda v, i: F.struct(F.lit(column).alias("relation"), (i + 1).cast("int").alias("ordinal"), v.alias("value")))
    return F.coalesce(items, F.array().cast("array<struct<relation:string,ordinal:int,value:string>>"))


def linked_items(products: DataFrame) -> DataFrame:
    """(product_id, relation, ordinal, value, target_id): every item that the cells of ``products`` list or refer to.

    A reference ``id:N`` means product N, any other the product with that SKU, without regard to case and outer white
    space; the smallest id if several have it. ``target_id`` is null if there is no such
    product, and for items that aren't references. ``products`` has one row for each ``product_id``.
    """
    items = products.select("product_id", F.inline(F.concat(*[_items(c) for c in ["parent", *LISTS]])))
    by_id, by_sku = parent_target(F.col("value"))
    refers = F.col("relation").isin(REFERENCES)
    references = items.where(refers).withColumn("by_id", F.col("value").rlike(PARENT_ID)).withColumn(
        "name", F.when(F.col("by_id"), by_id.cast("string")).otherwise(by_sku))
    _, own_sku = parent_target(F.col("sku"))
    skus = products.where(own_sku.isNotNull()).groupBy(own_sku.alias("name")).agg(F.min("product_id").alias("target_id"))
    names = products.select(F.lit(True).alias("by_id"), F.col("product_id").cast("string").alias("name"), F.col("product_id").alias("target_id"))
    names = names.union(skus.select(F.lit(False), "name", "target_id"))
    columns = ["product_id", "relation", "ordinal", "value", "target_id"]
    resolved = references.join(names, ["by_id", "name"], "left").select(*columns)
    return resolved.union(items.where(~refers).withColumn("target_id", F.lit(None).cast("bigint")).select(*columns))


def catalogue_relational_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each product's latest row as ``products`` and what its cells list or refer to as ``items``; returns the items."""
    path = output_dir(spark, "catalogue_relational_load", out_dir)
    products = materialize(latest_products(spark, tables_dir, [c for c in CATALOGUE_COLUMNS if c != "id"]), f"{path}/products")
    return materialize(linked_items(products), f"{path}/items")
