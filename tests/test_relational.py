"""Linked tables of a made-up catalogue and of the stored one."""

from conform.plans.relational import catalogue_relational_load, linked_items


def test_made_up_products(spark):
    columns = ["parent", "categories", "tags", "images", "grouped_products", "upsells", "cross_sells"]
    rows = [(1, " AB-1 ", "id:2", "Toys > Cars, ,Toys", "t,t", None, "ab-1,id:3,id:99", "id:5", None),
            (2, "ab-1", " \t", None, "", " , ", None, "id:99999999999999999999,nothing", "x"),
            (3, "id:5", "AB-1", None, None, None, None, None, "X "), (4, "X", None, None, None, None, None, None, None)]
    products = spark.createDataFrame(rows, "product_id bigint, sku string, " + ", ".join(f"{c} string" for c in columns))
    got = {tuple(r) for r in linked_items(products).collect()}
    assert got == {
        (1, "parent", 1, "id:2", 2), (1, "categories", 1, "Toys > Cars", None), (1, "categories", 2, "Toys", None),
        (1, "tags", 1, "t", None), (1, "tags", 2, "t", None), (1, "grouped_products", 1, "ab-1", 1),
        (1, "grouped_products", 2, "id:3", 3), (1, "grouped_products", 3, "id:99", None), (1, "upsells", 1, "id:5", None),
        (2, "upsells", 1, "id:99999999999999999999", None), (2, "upsells", 2, "nothing", None), (2, "cross_sells", 1, "x", 4),
        (3, "parent", 1, "AB-1", 1), (3, "cross_sells", 1, "X", 4)}
    assert linked_items(products.where("false")).count() == 0


def test_stored_catalogue(spark, medium, scratch):
    items = catalogue_relational_load(spark, medium, scratch)
    products = spark.read.parquet(f"{scratch}/products")
    assert products.count() == products.select("product_id").distinct().count() > 0
    targets = items.where("target_id is not null")
    assert targets.count() > 0
    assert targets.join(products, targets["target_id"] == products["product_id"], "left_anti").isEmpty()
    assert items.count() == items.select("product_id", "relation", "ordinal").distinct().count()
