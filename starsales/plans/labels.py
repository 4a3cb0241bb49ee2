"""One standard spelling for the cities and categories that stored labels spell in many ways."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsales.plans.star import over_star


def standard_labels(labels: DataFrame) -> DataFrame:
    """Each stored ``label`` of each ``attribute`` with the standard label of its group, and ``row_count``.

    ``labels`` has a row per use of a label. Labels belong together if they are equal in lower case once their
    accents are composed (NFC) and spaces, tabs and line breaks at either end are gone. The most used of these clean forms
    is the group's standard, the first by code point of equal ones. Only distinct labels leave the JVM.
    """

    @F.pandas_udf("string")
    def composed(label: pd.Series) -> pd.Series:
        return label.str.normalize("NFC").str.strip(" \t\r\n")

    counts = labels.where("label is not null").groupBy("attribute", "label").agg(F.count("*").alias("row_count"))
    clean = counts.withColumn("clean", composed("label")).withColumn("folded", F.lower("clean"))
    forms = clean.groupBy("attribute", "folded", "clean").agg(F.sum("row_count").alias("uses"))
    by_use = Window.partitionBy("attribute", "folded").orderBy(F.desc("uses"), "clean")
    standard = forms.withColumn("place", F.row_number().over(by_use)).where("place = 1")
    standard = standard.select("attribute", "folded", F.col("clean").alias("standard_label"))
    return clean.join(standard, ["attribute", "folded"]).select("attribute", "label", "standard_label", "row_count")


def standardize_labels(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Standard labels of the customers' cities and the products' categories."""
    cities = customers.select(F.lit("city").alias("attribute"), F.col("city").alias("label"))
    return standard_labels(cities.unionByName(products.select(F.lit("category").alias("attribute"), F.col("category").alias("label"))))


def cleaned_sales(sales: DataFrame, labels: DataFrame) -> DataFrame:
    """Sales rows without repeats, with standard spellings of city and category.

    Rows equal in order, customer, product, quantity and date count once; all else stays as stored.
    """
    columns = ["order_id", "customer_id", "product_id", "quantity", "order_date"]
    out = sales.withColumnRenamed("quantity_sold", "quantity").dropDuplicates(columns)
    for attribute in ("city", "category"):
        own = labels.where(F.col("attribute") == attribute).select(F.col("label").alias(attribute), F.col("standard_label").alias(f"standard_{attribute}"))
        out = out.join(own, attribute, "left").drop(attribute).withColumnRenamed(f"standard_{attribute}", attribute)
    return out.select(*columns, "city", "category", "unit_price", "total_revenue")


_LABELS_CTE = """
, labels AS (
    SELECT 'city' AS attribute, city AS label, count(*) AS row_count FROM dim_customer WHERE city IS NOT NULL GROUP BY city
    UNION ALL
    SELECT 'category', category, count(*) FROM dim_product WHERE category IS NOT NULL GROUP BY category
),
clean AS (SELECT *, trim(nfc_normalize(label), chr(32) || chr(9) || chr(10) || chr(13)) AS clean FROM labels),
forms AS (SELECT attribute, clean, lower(clean) AS folded, sum(row_count) AS uses FROM clean GROUP BY ALL),
standard AS (
    SELECT attribute, folded, clean AS standard_label FROM forms
    QUALIFY row_number() OVER (PARTITION BY attribute, folded ORDER BY uses DESC, clean) = 1
),
standardized AS (
    SELECT c.attribute, c.label, s.standard_label, c.row_count
    FROM clean c JOIN standard s ON c.attribute = s.attribute AND lower(c.clean) = s.folded
)"""

# SQL for DuckDB over the raw tables.
STANDARDIZE_LABELS_SQL = over_star(_LABELS_CTE + " SELECT * FROM standardized")
CLEANED_SALES_SQL = over_star(
    _LABELS_CTE
    + """
SELECT DISTINCT s.order_id, s.customer_id, s.product_id, s.quantity_sold AS quantity, s.order_date,
       a.standard_label AS city, b.standard_label AS category, s.unit_price, s.total_revenue
FROM sales s
LEFT JOIN standardized a ON a.attribute = 'city' AND a.label = s.city
LEFT JOIN standardized b ON b.attribute = 'category' AND b.label = s.category"""
)
