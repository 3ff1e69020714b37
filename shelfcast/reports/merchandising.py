"""Merchandising reports: trends, best sellers and dead stock."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    grouping_id,
    lit,
    row_number,
    sequence,
    when,
)

from shelfcast.functions.dates import DateRange, wall_clock_date, week_start
from shelfcast.functions.measures import (
    cart_rate,
    from_cents,
    money_total,
    percent,
    safe_divide,
    to_cents,
    total,
    sum_measures,
    traffic_counts,
    wide,
)
from shelfcast.functions.nulls import all_not_null
from shelfcast.operators.running_totals import with_running_totals
from shelfcast.silver.products import listed_products
from shelfcast.sources.scratch import materialize

# A product gets the first class whose threshold exceeds the revenue % of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def rolling_kpis(gold: DataFrame, days: int = 30) -> DataFrame:
    """Compute KPIs and revenue growth over a trailing window of ``days`` days for each date.

    Growth is relative to the previous period, and is null unless Gold fully covers both periods.
    """
    daily = materialize(
        gold.groupBy("activity_date").agg(
            *sum_measures("revenue", "units_sold", "views", "cart_adds")
        )
    )
    date_range = DateRange.of(daily, "activity_date")
    # Explode each day's totals to every date whose current or previous period includes that day.
    contributions = daily.withColumn(
        "age", explode(sequence(lit(0), lit(2 * days - 1)))
    )
    in_current_period = col("age") < days
    contributions = contributions.select(
        date_add("activity_date", "age").alias("activity_date"),
        *(when(in_current_period, col(name)).alias(name) for name in daily.columns[1:]),
        when(~in_current_period, col("revenue")).alias("earlier"),
    )
    date_spine = gold.sparkSession.range(1).select(
        date_range.each_day().alias("activity_date")
    )
    period_totals = (
        contributions.filter(date_range.holds(col("activity_date")))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("activity_date")
        .agg(*sum_measures(*daily.columns[1:]), money_total("earlier").alias("earlier"))
    )
    has_full_history = date_range.offset(col("activity_date")) >= 2 * days - 1
    growth = percent(col("revenue") - col("earlier"), col("earlier"))
    return period_totals.select(
        "activity_date",
        "revenue",
        "units_sold",
        "views",
        cart_rate().alias("cart_rate"),
        when(has_full_history, growth).alias("revenue_growth_pct"),
    )


def _aggregate_by_product_week(gold: DataFrame, *measures: str) -> DataFrame:
    week = week_start(col("activity_date")).alias("week_start")
    return gold.groupBy("category", week, "product_id").agg(*sum_measures(*measures))


def revenue_rollup(gold: DataFrame) -> DataFrame:
    """Cube sales, traffic and distinct product counts by category and week."""
    measures = ("revenue", "units_sold", "views", "cart_adds")
    grains = lit(["category_week", "category", "week", "total"])
    return (
        _aggregate_by_product_week(gold, *measures)
        .cube("category", "week_start")
        .agg(
            grains[grouping_id()].alias("grain"),
            *sum_measures(*measures),
            count_distinct("product_id").alias("products"),
        )
        .select("grain", "category", "week_start", *measures, "products")
    )


def top_products(gold: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by revenue per category and week, with their revenue share.

    Totals use a separate aggregation rather than a second window. This keeps the ranking a pure
    top-k, which Spark prunes in each task before the shuffle, regardless of category size.
    """
    group_keys = ["category", "week_start"]
    weekly = materialize(
        _aggregate_by_product_week(
            gold.filter(all_not_null("category")), "revenue", "units_sold"
        )
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("revenue"), "product_id")
    top_ranked = (
        weekly.filter(col("revenue") > 0)
        .withColumn("revenue_rank", row_number().over(rank_window))
        .filter(col("revenue_rank") <= limit)
    )
    group_totals = weekly.groupBy(*group_keys).agg(F.sum("revenue").alias("overall"))
    return top_ranked.join(group_totals, group_keys).select(
        *group_keys,
        "revenue_rank",
        "product_id",
        "revenue",
        "units_sold",
        percent(col("revenue"), col("overall")).alias("share_pct"),
    )


def abc_classes(catalog: DataFrame, sales: DataFrame) -> DataFrame:
    """Rank listed products by revenue and assign ABC classes by preceding cumulative share."""
    revenue = sales.groupBy("product_id").agg(
        F.sum(to_cents(col("amount"))).alias("cents")
    )
    products = materialize(
        listed_products(catalog).join(revenue, "product_id", "left").fillna(0)
    )
    total_cents = lit(products.agg(total("cents")).first()[0])
    ranked = with_running_totals(
        products,
        [desc("cents"), "product_id"],
        {"revenue_rank": lit(1), "cents_so_far": col("cents")},
    )
    preceding_cents = wide(col("cents_so_far") - col("cents"))
    class_cases = (
        when(preceding_cents * 100 < wide(total_cents) * pct, name)
        for name, pct in ABC_THRESHOLDS.items()
    )
    return ranked.select(
        "product_id",
        from_cents(col("cents")).alias("revenue"),
        "revenue_rank",
        safe_divide(col("cents_so_far"), total_cents).alias("cumulative_share"),
        coalesce(*class_cases, lit("C")).alias("abc_class"),
    )


def dormant_products(
    catalog: DataFrame, sales: DataFrame, clicks: DataFrame, lookback: DateRange
) -> DataFrame:
    """Return listed products with no sales during ``lookback``, and their traffic in that range."""
    last_sales = sales.groupBy("product_id").agg(
        F.max(wall_clock_date("sale_date")).alias("last_sale_day")
    )
    traffic = (
        clicks.filter(lookback.holds(wall_clock_date("click_timestamp")))
        .groupBy("product_id")
        .agg(*traffic_counts())
    )
    last_sale = col("last_sale_day")
    return (
        listed_products(catalog)
        .join(last_sales, "product_id", "left")
        .filter(
            lit(bool(lookback)) & (last_sale.isNull() | (last_sale < lookback.start))
        )
        .join(traffic, "product_id", "left")
        .fillna(0, ["views", "cart_adds"])
        .select(
            "product_id",
            last_sale,
            datediff(lookback.end, last_sale).alias("idle_days"),
            col("views").alias("recent_views"),
            col("cart_adds").alias("recent_cart_adds"),
        )
    )
