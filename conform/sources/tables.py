"""Landing tables: names, export layouts and mapping specs.

The landing area holds one Parquet table per name in a folder. ``people``
and ``catalogue`` carry export rows as raw text plus provenance columns;
``file_manifest`` lists every landed file; ``mapping_specs`` holds the JSON
specs; ``csv_lines`` holds raw CSV files line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conform.plans.spec import Rule, parse_spec

# Header of the people export layout.
PEOPLE_COLUMNS = ["name", "age", "birthday", "gender"]

# Header of the catalogue export layout: the shop tool's 51 export columns in
# lower snake case, in file order.
CATALOGUE_COLUMNS = [
    "id", "type", "sku", "name", "published", "is_featured", "visibility_in_catalog",
    "short_description", "description", "date_sale_price_starts", "date_sale_price_ends",
    "tax_status", "tax_class", "in_stock", "stock", "backorders_allowed", "sold_individually",
    "weight_lbs", "length_in", "width_in", "height_in", "allow_customer_reviews",
    "purchase_note", "sale_price", "regular_price", "categories", "tags", "shipping_class",
    "images", "download_limit", "download_expiry_days", "parent", "grouped_products",
    "upsells", "cross_sells", "external_url", "button_text", "position", "attribute_1_name",
    "attribute_1_values", "attribute_1_visible", "attribute_1_global", "attribute_2_name",
    "attribute_2_values", "attribute_2_visible", "attribute_2_global", "meta_wpcom_is_markdown",
    "download_1_name", "download_1_url", "download_2_name", "download_2_url",
]

LAYOUT_COLUMNS = {"people": PEOPLE_COLUMNS, "catalogue": CATALOGUE_COLUMNS}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landing table, read lazily so Catalyst prunes and pushes down."""
    return spark.read.parquet(table_path(tables_dir, name))


def spec_texts(spark: SparkSession, tables_dir: str) -> list[tuple[int, str, str]]:
    """(spec_id, layout, spec_json) of every spec, ordered by spec_id.

    Specs are configuration, a handful of short texts, so they are brought
    to the driver where rules are validated before any data job runs.
    """
    rows = (
        read_table(spark, tables_dir, "mapping_specs")
        .select("spec_id", "layout", "spec_json")
        .orderBy("spec_id")
        .collect()
    )
    return [(r.spec_id, r.layout, r.spec_json) for r in rows]


def load_spec(spark: SparkSession, tables_dir: str, spec_id: int) -> tuple[str, list[Rule]]:
    """(layout, validated rules) of one spec; raises ``SpecError`` if invalid."""
    rows = (
        read_table(spark, tables_dir, "mapping_specs")
        .where(F.col("spec_id") == spec_id)
        .select("layout", "spec_json")
        .collect()
    )
    if len(rows) != 1:
        raise KeyError(f"mapping spec {spec_id} not found")
    layout, text = rows[0].layout, rows[0].spec_json
    return layout, parse_spec(text, LAYOUT_COLUMNS.get(layout))
