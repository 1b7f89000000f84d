"""Sales analytics: wide table, revenue rollup, daily time series and campaign effectiveness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    expr,
    get,
    grouping_id,
    isnotnull,
    lag,
    lit,
    month,
    struct,
    when,
    year,
    zeroifnull,
)

from starmart.analytics.revenue import (
    MONEY_TYPE,
    money_sum,
    get_sales_with_revenue,
    with_revenue,
)
from starmart.operators.joins import lookup_joins
from starmart.sinks.files import rebalance_by, write_parquet
from starmart.storage import materialize, new_run_folder
from starmart.warehouse import tables
from starmart.warehouse.star import StarSchemaSource

# Per dimension: the attribute added to the wide table and the aggregate used for duplicate keys.
WIDE_ATTRIBUTES = {
    tables.USER_DIMENSION: ("user_type", F.min),
    tables.CAMPAIGN_DIMENSION: ("campaign_name", F.min),
    tables.MERCHANT_DIMENSION: ("merchant_country", F.min),
    tables.STAFF_DIMENSION: ("staff_job_level", F.min),
    tables.ORDER_DIMENSION: ("order_delay_in_days", F.max),
}
SMALL_DIMENSIONS = (tables.CAMPAIGN_DIMENSION, tables.MERCHANT_DIMENSION)

# Number of grouping columns at each grain of the revenue rollup, finest grain first.
ROLLUP_DEPTHS = {"month": 3, "year": 2, "type": 1, "total": 0}

MOVING_WINDOW_DAYS = 7


def sales_wide_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the fact table with revenue and the main dimension attributes, partitioned by year.

    Each dimension is deduplicated by key first, so the left joins preserve the fact row count.
    """
    star = StarSchemaSource(spark, data_dir).prepared_for(tables.SALE_FACT)
    fact = star.stored_by_key(tables.SALE_FACT)
    # Join orders first, while the fact table is still bucketed. Join small dimensions last to keep
    # rows narrow during shuffles.
    join_order = sorted(
        WIDE_ATTRIBUTES,
        key=lambda table: (
            table in SMALL_DIMENSIONS,
            table is not tables.ORDER_DIMENSION,
        ),
    )
    products, *dimensions = star.tables(tables.PRODUCT_DIMENSION, *join_order)
    lookups = {}
    for table, dim_df in zip(join_order, dimensions, strict=True):
        name, agg_func = WIDE_ATTRIBUTES[table]
        lookups[table.key] = dim_df.groupBy(table.key).agg(agg_func(name).alias(name))
    wide = with_revenue(lookup_joins(fact, lookups, "left"), products).select(
        *fact.columns,
        col("revenue").cast(MONEY_TYPE),
        "product_type",
        *(name for name, _ in WIDE_ATTRIBUTES.values()),
        year("date_id").alias("sale_year"),
    )
    target_dir = output_dir or new_run_folder(spark, "sales_wide")
    by_year = rebalance_by(wide, "sale_year")
    return write_parquet(
        by_year, f"{target_dir}/sales_wide", apart_by=["sale_year"]
    ).drop("sale_year")


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up units, revenue and orders by product type, year and month.

    Includes subtotals and a grand total. ``grain`` distinguishes subtotals from undated sales,
    which also have a null year and month. Orders are pre-aggregated to one row per type and month,
    regardless of line count. Counting only an order's first row in each group avoids shuffling the
    order ids once per grain.
    """
    sales = get_sales_with_revenue(StarSchemaSource(spark, data_dir))
    levels = ["product_type", "sale_year", "sale_month"]
    order_subtotals = (
        sales.withColumns(
            {"sale_year": year("date_id"), "sale_month": month("date_id")}
        )
        .groupBy("order_id", *levels)
        .agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
    )
    order_window = Window.partitionBy("order_id").orderBy(*levels)
    first_row_flags = {}
    for grain, depth in ROLLUP_DEPTHS.items():
        group = struct("order_id", *levels[:depth])
        first_row_flags[f"opens_{grain}"] = ~group.eqNullSafe(
            lag(group).over(order_window)
        )
    grain_index = bit_count(grouping_id())
    totals = order_subtotals.withColumns(first_row_flags).rollup(*levels)
    return totals.agg(
        get(lit(list(ROLLUP_DEPTHS)), grain_index).alias("grain"),
        F.sum("units").alias("units"),
        money_sum("revenue").alias("revenue"),
        get(array(*map(count_if, first_row_flags)), grain_index).alias("order_count"),
    ).select("grain", *levels, "units", "revenue", "order_count")


def daily_sales_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders, revenue and running totals for every calendar day up to the last sale.

    The fact table is aggregated by day first, so later steps scale only with the number of days.
    """
    star = StarSchemaSource(spark, data_dir)
    sales = get_sales_with_revenue(star)
    calendar = star.table(tables.DATE_DIMENSION)
    daily = materialize(
        sales.filter("date_id IS NOT NULL")
        .groupBy("date_id")
        .agg(
            count_distinct("order_id").alias("orders"), F.sum("revenue").alias("amount")
        )
    )
    # Each day's sales contribute to that day (age 0) and to the moving sums of the next six days.
    exploded = daily.withColumn("age", explode(lit(list(range(MOVING_WINDOW_DAYS)))))
    shifted = exploded.withColumn("date_id", date_add("date_id", "age"))
    is_same_day = col("age") == 0
    daily_totals = (
        calendar.filter(col("date_id") <= daily.agg(F.max("date_id")).scalar())
        .join(shifted, "date_id", "left")
        .groupBy("date_id", "date_is_weekend", "date_is_holiday")
        .agg(
            zeroifnull(F.sum(when(is_same_day, col("orders")))).alias("order_count"),
            money_sum(when(is_same_day, col("amount"))).alias("revenue"),
            money_sum("amount").alias("revenue_7_days"),
        )
    )
    ytd_window = Window.partitionBy(year("date_id")).orderBy("date_id")
    return daily_totals.withColumn(
        "revenue_year_to_date", F.sum("revenue").over(ytd_window)
    )


def campaign_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders, buyers, revenue and the cost of redeemed discounts per campaign.

    Sales without a campaign are reported in a separate row.
    """
    star = StarSchemaSource(spark, data_dir)
    transactions = star.clean.table("campaign_transactions")
    order_totals = (
        get_sales_with_revenue(star)
        .groupBy("order_id", "campaign_id", "user_id")
        .agg(F.sum("revenue").alias("revenue"))
        .join(transactions.select("order_id", "availed"), "order_id", "left")
    )
    is_availed = col("availed") & (
        col("campaign_id") != tables.CAMPAIGN_DIMENSION.placeholder
    )
    # Use grouping sets to aggregate by order and by buyer in a single shuffle.
    grouped = order_totals.withColumn("is_availed", is_availed).groupingSets(
        [["campaign_id", "order_id", "is_availed"], ["campaign_id", "user_id"]],
        *("campaign_id", "order_id", "is_availed", "user_id"),
    )
    revenue = col("revenue")
    is_order = isnotnull("order_id")
    totals = (
        grouped.agg(F.sum(revenue).alias("revenue"))
        .groupBy("campaign_id")
        .agg(
            count("order_id").alias("order_count"),
            count("user_id").alias("buyer_count"),
            money_sum(when(is_order, revenue)).alias("gross_revenue"),
            count_if("is_availed").alias("availed_orders"),
            money_sum(when(col("is_availed"), revenue)).alias("availed_revenue"),
        )
    )
    campaigns = star.table(tables.CAMPAIGN_DIMENSION)
    discounts = campaigns.groupBy("campaign_id").agg(
        F.max("campaign_discount").alias("discount")
    )
    return (
        totals.join(discounts, "campaign_id", "left")
        .withColumn("discount_cost", expr("double(availed_revenue) * discount"))
        .drop("discount")
    )
