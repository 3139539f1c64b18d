"""Business rules on cleaned sales rows: amount, bands, running total, date parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Price bands: below LOW_PRICE is Low, below HIGH_PRICE is Medium, else High.
LOW_PRICE = 50
HIGH_PRICE = 200
# Discount tiers: above PREMIUM_AMOUNT is Premium, above STANDARD_AMOUNT Standard.
PREMIUM_AMOUNT = 1000
STANDARD_AMOUNT = 500


def total_amount() -> Column:
    """``price * quantity``, unrounded."""
    return F.col("price") * F.col("quantity")


def price_category(price: Column | str = "price") -> Column:
    """Low below 50, Medium below 200, High otherwise (NULL falls to High)."""
    p = F.col(price) if isinstance(price, str) else price
    return (
        F.when(p < LOW_PRICE, "Low").when(p < HIGH_PRICE, "Medium").otherwise("High")
    )


def discount_tier(amount: Column | str = "total_amount") -> Column:
    """Premium above 1000, Standard above 500, Basic otherwise. A label only."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return (
        F.when(a > PREMIUM_AMOUNT, "Premium")
        .when(a > STANDARD_AMOUNT, "Standard")
        .otherwise("Basic")
    )


def date_parts(ts: str = "extraction_timestamp") -> dict[str, Column]:
    """Year, month and day of the extraction instant."""
    return {
        "extraction_year": F.year(ts),
        "extraction_month": F.month(ts),
        "extraction_day": F.dayofmonth(ts),
    }


def running_totals(
    df: DataFrame,
    key: str = "product_id",
    order: str = "extraction_timestamp",
    value: str = "total_amount",
) -> DataFrame:
    """Cumulative ``value`` per ``key`` in ``order``, one row per (key, order value).

    Rows sharing an instant share one total, as a RANGE frame gives. The rows
    are first summed per (key, instant) with partial aggregation, so a product
    holding a large share of all rows reaches the window only as one row per
    instant; the window then runs over those small per-product series.
    """
    per_instant = df.groupBy(key, order).agg(F.sum(value).alias("_instant_total"))
    frame = (
        Window.partitionBy(key)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return per_instant.select(
        key, order, F.sum("_instant_total").over(frame).alias("running_total")
    )


def add_running_total(
    df: DataFrame,
    key: str = "product_id",
    order: str = "extraction_timestamp",
    value: str = "total_amount",
) -> DataFrame:
    """Attach the running total of each row's (key, instant) to every row.

    The join back is on (key, instant); a hot product spreads over its many
    instants, and adaptive execution splits any single hot instant.
    """
    totals = running_totals(df, key, order, value)
    return df.join(totals, on=[key, order], how="left").select(
        *df.columns, "running_total"
    )


def apply_business_rules(df: DataFrame) -> DataFrame:
    """Add total_amount, price_category, discount_tier, running_total and date parts."""
    ruled = df.withColumn("total_amount", total_amount())
    ruled = ruled.withColumns(
        {
            "price_category": price_category(),
            "discount_tier": discount_tier(),
        }
    )
    ruled = add_running_total(ruled)
    return ruled.withColumns(date_parts())
