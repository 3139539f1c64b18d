"""Product enrichment from a lookup table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "Unknown"


def enrich_products(
    df: DataFrame,
    lookup: DataFrame,
    key: str = "product_id",
    attributes: tuple[str, ...] = ("category", "supplier"),
    default: str = UNKNOWN,
) -> DataFrame:
    """Left-join ``lookup`` on ``key`` and default missing attributes.

    A row with k matching lookup rows appears k times; a row with none, or a
    NULL key, appears once with ``default`` attributes. The join strategy is
    Spark's: adaptive execution broadcasts the lookup when its measured size is
    small and otherwise sort-merges, splitting partitions of hot products.
    """
    right = lookup.select(key, *attributes)
    joined = df.join(right, on=key, how="left")
    filled = joined.withColumns(
        {a: F.coalesce(F.col(a), F.lit(default)) for a in attributes}
    )
    return filled.select(*df.columns, *attributes)


def lookup_key_duplicates(lookup: DataFrame, key: str = "product_id") -> DataFrame:
    """Keys with more than one lookup row, with their row count and categories.

    ``categories`` holds the distinct non-NULL categories in code-point order.
    """
    grouped = lookup.filter(F.col(key).isNotNull()).groupBy(key)
    counted = grouped.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.array_sort(F.collect_set("category")).alias("categories"),
    )
    return counted.filter(F.col("row_count") > 1)


def dimension_drift(dimension: DataFrame, lookup: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Products whose category or supplier is no longer among those of the lookup.

    ``revenue`` is what the cleaned sales rows of the product add up to: the
    amount that a report by dimension files differently from one by lookup.
    A missing value, or a product without lookup rows, reads as ``Unknown``.
    """
    def known(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(UNKNOWN))

    current = lookup.groupBy("product_id").agg(
        F.array_sort(F.collect_set(known("category"))).alias("lookup_categories"),
        F.array_sort(F.collect_set(known("supplier"))).alias("lookup_suppliers"),
    )
    none = F.array(F.lit(UNKNOWN))
    compared = dimension.select("product_id", "category", "supplier").join(current, "product_id", "left")
    compared = compared.withColumns({c: F.coalesce(c, none) for c in ("lookup_categories", "lookup_suppliers")})
    drifted = compared.filter(
        ~F.array_contains("lookup_categories", known("category"))
        | ~F.array_contains("lookup_suppliers", known("supplier"))
    )
    revenue = cleaned.groupBy("product_id").agg(F.sum(F.col("price") * F.col("quantity")).alias("revenue"))
    return drifted.join(revenue, "product_id", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
