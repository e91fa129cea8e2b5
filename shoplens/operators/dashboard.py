"""Dashboard tables: value tiers, the purchase fact, filters, KPIs, bridges, trends and matrices.

The fact table is purchase grain. Everything the dashboard shows is an
aggregate of it, so each report is one grouped aggregation (map-side
combined) plus, at most, a join against a table whose size is fixed by a
small domain such as channels, months or size tiers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.columns import double_mean, money_sum, scalars, wall_clock
from shoplens.operators.channels import CHANNEL_PERFORMANCE_CTES
from shoplens.operators.customers import CUSTOMER_METRICS_CTES
from shoplens.operators.quantiles import approx_quantiles, exact_quantiles
from shoplens.operators.ranking import rank_by
from shoplens.session import checkpoint_root
from shoplens.sources.ingest import compose_sql

TIER_PROBS = (0.33, 0.66)
SIZE_ORDER = ("XS", "S", "M", "L", "XL")  # display order of the standard size tiers

FACT_COLUMNS = (
    "transaction_id",
    "customer_id",
    "transaction_date",
    "product_category",
    "size_tier",
    "quantity",
    "price_per_unit",
    "discount_percent",
    "sales_channel",
    "total_amount",
    "return_id",
    "return_date",
    "return_reason",
    "refund_amount",
    "is_returned",
    "acquisition_channel",
    "customer_segment",
)


# ---------------------------------------------------------------- value tiers


def value_tiers(metrics: DataFrame, approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """Low, Medium or High Value tier per metrics row when nobody carries a segment.

    The cuts are the 0.33 and 0.66 quantiles of net spend over all rows,
    buyers or not; a value equal to a cut takes the lower tier. When any row
    has a segment, every row keeps its own. The metrics are read by three
    branches (cuts, the all-missing flag and the rows themselves), so they are
    checkpointed once; the cuts and the flag are attached as scalar subqueries.
    """
    checkpoint_root(metrics.sparkSession)
    metrics = metrics.checkpoint(eager=True)
    if approximate:
        cuts = approx_quantiles(metrics, "net_monetary", TIER_PROBS, ["q33", "q66"], accuracy=accuracy)
    else:
        cuts = exact_quantiles(metrics, "net_monetary", TIER_PROBS, ["q33", "q66"])
    missing = metrics.agg(F.coalesce(F.bool_and(F.col("customer_segment").isNull()), F.lit(True)).alias("_none"))
    cut = scalars(cuts)
    joined = metrics.withColumn("q33", cut["q33"]).withColumn("q66", cut["q66"])
    net = F.col("net_monetary").cast("double")
    tier = (
        F.when(net <= F.col("q33"), F.lit("Low Value"))
        .when(net <= F.col("q66"), F.lit("Medium Value"))
        .otherwise(F.lit("High Value"))
    )
    return joined.withColumn(
        "customer_segment", F.when(scalars(missing)["_none"], tier).otherwise(F.col("customer_segment"))
    )


def value_tier_report(metrics: DataFrame, approximate: bool = False) -> DataFrame:
    return value_tiers(metrics, approximate).select("customer_id", "net_monetary", "customer_segment", "q33", "q66")


def segmented_metrics(metrics: DataFrame) -> DataFrame:
    """Metrics rows with segments as the dashboard shows them (value tiers when none exists)."""
    return value_tiers(metrics).drop("q33", "q66")


# ---------------------------------------------------------------- fact and filters


def dashboard_fact(purchases: DataFrame, returns: DataFrame, segmented: DataFrame) -> DataFrame:
    """Purchases with every return column, acquisition channel and segment.

    A purchase appears once per matching return; several metrics rows of one
    customer multiply it. A return is marked by the presence of its id.
    """
    r = returns.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id", "return_id", "return_date", "return_reason", "refund_amount"
    )
    customers = segmented.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "acquisition_channel", "customer_segment"
    )
    fact = purchases.join(r, "transaction_id", "left").withColumn("is_returned", F.col("return_id").isNotNull())
    return fact.join(customers, "customer_id", "left").select(*FACT_COLUMNS)


def with_month(fact: DataFrame) -> DataFrame:
    """The fact with ``transaction_month``, the first day of each purchase's month, to be stored by."""
    return fact.withColumn("transaction_month", F.trunc(F.col("transaction_date").cast("date"), "month"))


def filter_domains(fact: DataFrame) -> DataFrame:
    """Filter options: date bounds and the channels and segments present in the fact.

    The fact is read once, for the date bounds of each channel and segment.
    """
    checkpoint_root(fact.sparkSession)
    present = fact.groupBy("acquisition_channel", "customer_segment").agg(
        F.min("transaction_date").alias("first"), F.max("transaction_date").alias("last")
    ).checkpoint(eager=True)
    dates = present.agg(
        F.date_format(F.min("first"), "yyyy-MM-dd").alias("date_min"), F.date_format(F.max("last"), "yyyy-MM-dd").alias("date_max")
    )
    date_rows = dates.select(
        F.explode(
            F.array(
                F.struct(F.lit("date_min").alias("kind"), F.col("date_min").alias("value")),
                F.struct(F.lit("date_max").alias("kind"), F.col("date_max").alias("value")),
            )
        ).alias("r")
    ).select("r.kind", "r.value", F.lit(1).alias("ordinal")).where(F.col("value").isNotNull())

    def listed(column: str, kind: str) -> DataFrame:
        values = present.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct()
        return rank_by(values, [F.asc("value")], "ordinal").select(F.lit(kind).alias("kind"), "value", "ordinal")

    return date_rows.unionByName(listed("acquisition_channel", "channel")).unionByName(
        listed("customer_segment", "segment")
    )


@dataclass(frozen=True)
class DashboardFilter:
    """The dashboard's global filter. ``None`` selects every value of the domain.

    Dates are inclusive calendar days of ``transaction_date`` and
    ``return_date``. Rows with a null channel or segment never pass, and an
    empty list selects nothing. Return days and sales channels limit rows only
    if they are given.
    """

    start: dt.date | None = None
    end: dt.date | None = None
    channels: Sequence[str] | None = None
    segments: Sequence[str] | None = None
    return_start: dt.date | None = None
    return_end: dt.date | None = None
    sales_channels: Sequence[str] | None = None


def _in_list(column: str, values: Sequence[str] | None):
    c = F.col(column)
    if values is None:
        return c.isNotNull()
    if len(values) == 0:
        return F.lit(False)
    return c.isin(list(values))


def _day_range(column: str, start: dt.date | None, end: dt.date | None):
    c = F.col(column)
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= wall_clock(start))
    if end is not None:
        cond = cond & (c < wall_clock(end + dt.timedelta(days=1)))
    return cond


def filtered_fact(fact: DataFrame, flt: DashboardFilter = DashboardFilter()) -> DataFrame:
    """Fact rows inside the filter; those without a transaction date never pass."""
    rows = labelled_fact(fact, flt).where(F.col("transaction_date").isNotNull())
    return rows if flt.sales_channels is None else rows.where(_in_list("sales_channel", flt.sales_channels))


def labelled_fact(fact: DataFrame, flt: DashboardFilter = DashboardFilter()) -> DataFrame:
    """Fact rows inside the filter's channels, segments and, where given, dates.

    From a fact stored by month only the months between the dates are read.
    """
    if "transaction_month" in fact.columns:
        month = F.col("transaction_month")
        if flt.start is not None:
            fact = fact.where(month >= F.lit(flt.start.replace(day=1)))
        if flt.end is not None:
            fact = fact.where(month <= F.lit(flt.end.replace(day=1)))
    rows = fact.where(_in_list("acquisition_channel", flt.channels) & _in_list("customer_segment", flt.segments))
    for column, start, end in (("transaction_date", flt.start, flt.end), ("return_date", flt.return_start, flt.return_end)):
        if start is not None or end is not None:
            rows = rows.where(_day_range(column, start, end))
    return rows


def filtered_returns(
    fact: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    sales_channels: Sequence[str] | None = None,
) -> DataFrame:
    """Fact rows whose return falls within the dates and whose sales channel is listed."""
    return fact.where(_day_range("return_date", start, end) & _in_list("sales_channel", sales_channels))


# ---------------------------------------------------------------- reports


def revenue_kpis(rows: DataFrame) -> DataFrame:
    """Gross revenue, refunds, net revenue, row counts and return rate; zeros when empty."""
    k = rows.agg(
        money_sum(F.col("total_amount")).alias("gross_revenue"),
        money_sum(F.col("refund_amount")).alias("total_refunds"),
        F.count(F.lit(1)).alias("total_transactions"),
        F.count(F.when(F.col("is_returned"), 1)).alias("returned_transactions"),
    )
    return k.select(
        "gross_revenue",
        "total_refunds",
        (F.col("gross_revenue") - F.col("total_refunds")).cast("decimal(20,2)").alias("net_revenue"),
        "total_transactions",
        "returned_transactions",
        F.when(
            F.col("total_transactions") > 0,
            F.col("returned_transactions").cast("double") / F.col("total_transactions"),
        )
        .otherwise(F.lit(0.0))
        .alias("return_rate"),
    )


def segment_revenue(rows: DataFrame) -> DataFrame:
    """Transactions, returns, list revenue, discounts, refunds and net revenue per segment."""
    per = rows.groupBy(F.col("customer_segment").alias("segment")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if("is_returned").alias("returned_transactions"),
        money_sum(F.col("quantity") * F.col("price_per_unit")).alias("list_revenue"),
        money_sum(F.col("total_amount")).alias("paid"),
        money_sum(F.col("refund_amount")).alias("refunds"),
    )
    return per.select(
        "segment", "transactions", "returned_transactions", (F.col("returned_transactions") / F.col("transactions")).alias("return_rate"),
        "list_revenue", (F.col("list_revenue") - F.col("paid")).cast("decimal(20,2)").alias("discounts"), "refunds",
        (F.col("paid") - F.col("refunds")).cast("decimal(20,2)").alias("net_revenue"),
    )


def _step(order: int, name: str, amount, measure: str | None = None):
    fields = [F.lit(order).alias("step_order"), F.lit(name).alias("step")]
    if measure is not None:
        fields.append(F.lit(measure).alias("measure"))
    return F.struct(*fields, amount.cast("decimal(20,2)").alias("amount"))


def revenue_bridge(kpis: DataFrame) -> DataFrame:
    """Gross revenue, minus refunds, to net revenue: three waterfall steps."""
    return kpis.select(
        F.inline(
            F.array(
                _step(1, "Gross Revenue", F.col("gross_revenue"), "absolute"),
                _step(2, "Refunds", -F.col("total_refunds"), "relative"),
                _step(3, "Net Revenue", F.col("net_revenue"), "total"),
            )
        )
    )


def discount_bridge(rows: DataFrame) -> DataFrame:
    """List revenue before discounts, minus discounts, minus refunds, to net revenue."""
    k = rows.agg(
        money_sum(F.col("quantity") * F.col("price_per_unit"), 38).alias("list_revenue"),
        money_sum(F.col("total_amount")).alias("gross"),
        money_sum(F.col("refund_amount")).alias("refunds"),
    )
    return k.select(
        F.inline(
            F.array(
                _step(1, "List Revenue", F.col("list_revenue")),
                _step(2, "Discounts", F.col("gross") - F.col("list_revenue")),
                _step(3, "Refunds", -F.col("refunds")),
                _step(4, "Net Revenue", F.col("gross") - F.col("refunds")),
            )
        )
    )


def return_reasons(rows: DataFrame) -> DataFrame:
    """Returned rows per exact return reason, with each reason's share of them.

    Free-text reasons make this domain grow with the data, so the total comes
    from a scalar subquery, not from an unpartitioned window.
    """
    counts = (
        rows.where(F.col("is_returned") & F.col("return_reason").isNotNull())
        .groupBy("return_reason")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    total = scalars(counts.agg(F.sum("count").alias("_total")))["_total"]
    return counts.select("return_reason", "count", (F.col("count") / total).alias("share"))


def _gap_free_trend(rows: DataFrame, period: F.Column, step: str, label: str, to_label) -> DataFrame:
    kept = rows.where(F.col("is_returned") & F.col("return_date").isNotNull())
    sums = kept.groupBy(period.alias("_start")).agg(money_sum(F.col("refund_amount")).alias("refund_amount"))
    bounds = sums.agg(F.min("_start").alias("lo"), F.max("_start").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr(f"INTERVAL {step}"))).alias("_start")
    )
    joined = calendar.join(sums, "_start", "left")
    return joined.select(
        to_label(F.col("_start")).alias(label),
        F.coalesce(F.col("refund_amount"), F.lit(0).cast("decimal(20,2)")).alias("refund_amount"),
    )


def refund_trend_monthly(rows: DataFrame) -> DataFrame:
    """Refunds per calendar month of return date, every month between the first and last."""
    return _gap_free_trend(
        rows, F.trunc(F.col("return_date").cast("date"), "month"), "1 MONTH", "month_end", F.last_day
    )


def refund_trend_weekly(rows: DataFrame) -> DataFrame:
    """Refunds per Monday-to-Sunday week of return date, every week between the first and last."""
    return _gap_free_trend(
        rows, F.date_trunc("week", F.col("return_date")).cast("date"), "7 DAYS", "week_start", lambda c: c
    )


def ltv_cac_matrix(
    segmented: DataFrame,
    performance: DataFrame,
    channels: Sequence[str] | None = None,
    segments: Sequence[str] | None = None,
) -> DataFrame:
    """Mean lifetime value and customer count per segment and channel, beside the channel's CAC."""
    kept = segmented.where(_in_list("acquisition_channel", channels) & _in_list("customer_segment", segments))
    cells = kept.groupBy("customer_segment", F.col("acquisition_channel").alias("channel")).agg(
        double_mean(F.col("net_monetary")).alias("avg_ltv"),
        F.count(F.lit(1)).alias("customer_count"),
    )
    return cells.join(performance.select("channel", "cac"), "channel").select(
        "customer_segment", "channel", "avg_ltv", "cac", "customer_count"
    )


def size_order(sizes: DataFrame) -> DataFrame:
    """Display position of each size: XS to XL first, then the others in code-point order."""
    known = F.array_position(F.array(*[F.lit(s) for s in SIZE_ORDER]), F.col("size_tier")).cast("int")
    ranked = sizes.select("size_tier", known.alias("_known"))
    others = Window.partitionBy((F.col("_known") > 0).alias("_k")).orderBy("size_tier")
    return ranked.select(
        "size_tier",
        F.when(F.col("_known") > 0, F.col("_known"))
        .otherwise(F.lit(len(SIZE_ORDER)) + F.row_number().over(others))
        .alias("size_order"),
    )


def return_heatmap(rows: DataFrame) -> DataFrame:
    """Return rate for every category and size seen, sizes in display order, absent cells 0.

    Every category row is expanded over the list of sizes, which fills the
    cells that have no purchases. Sizes that differ only in case stay
    separate. The cells with purchases are checkpointed, so the fact is
    aggregated once for the size list and the matrix.
    """
    both = rows.where(F.col("product_category").isNotNull() & F.col("size_tier").isNotNull())
    return filled_heatmap(both.groupBy("product_category", "size_tier").agg(
        (F.count(F.when(F.col("is_returned"), 1)) / F.count(F.lit(1))).alias("return_rate")
    ))


def filled_heatmap(cells: DataFrame) -> DataFrame:
    """The return rates of ``cells`` for every category and size among them, sizes in display order."""
    checkpoint_root(cells.sparkSession)
    cells = cells.checkpoint(eager=True)
    sizes = size_order(cells.select("size_tier").distinct()).agg(
        F.collect_list(F.struct("size_tier", "size_order")).alias("sizes")
    )
    grid = cells.select("product_category").distinct().select(
        "product_category", F.inline(scalars(sizes)["sizes"])
    )
    return grid.join(cells, ["product_category", "size_tier"], "left").select(
        "product_category", "size_tier", "size_order", F.coalesce(F.col("return_rate"), F.lit(0.0)).alias("return_rate")
    )


def channel_segment_mix(segmented: DataFrame) -> DataFrame:
    """Segment share within each channel against the overall share, and their ratio (lift)."""
    kept = segmented.where(F.col("acquisition_channel").isNotNull() & F.col("customer_segment").isNotNull())
    counts = kept.groupBy("acquisition_channel", "customer_segment").agg(F.count(F.lit(1)).alias("customer_count"))
    channel_total = F.sum("customer_count").over(Window.partitionBy("acquisition_channel"))
    segment_total = F.sum("customer_count").over(Window.partitionBy("customer_segment"))
    all_total = scalars(counts.agg(F.sum("customer_count").alias("_all")))["_all"]
    mix = counts.select(
        "acquisition_channel",
        "customer_segment",
        "customer_count",
        (F.col("customer_count") / channel_total).alias("share"),
        (segment_total / all_total).alias("overall_share"),
    )
    return mix.withColumn("lift", F.col("share") / F.col("overall_share"))


def blended_unit_economics(
    customers: DataFrame, purchases: DataFrame, returns: DataFrame, marketing_spend: DataFrame, metrics: DataFrame
) -> DataFrame:
    """Business-wide blended CAC, mean lifetime value, their ratio and return rate, with targets."""
    spend = marketing_spend.agg(money_sum(F.col("spend")).alias("total_spend"))
    count = customers.agg(F.count(F.lit(1)).alias("customer_count"))
    ltv = metrics.agg(double_mean(F.col("net_monetary")).alias("avg_ltv"))
    r = returns.where(F.col("transaction_id").isNotNull()).select("transaction_id", F.lit(True).alias("_matched"))
    lines = purchases.select("transaction_id").join(r, "transaction_id", "left")
    rate = lines.agg((F.count(F.col("_matched")) / F.count(F.lit(1))).alias("return_rate"))
    row = spend.select(
        "total_spend",
        scalars(count)["customer_count"].alias("customer_count"),
        scalars(ltv)["avg_ltv"].alias("avg_ltv"),
        scalars(rate)["return_rate"].alias("return_rate"),
    )
    blended = F.when(F.col("customer_count") > 0, F.col("total_spend").cast("double") / F.col("customer_count"))
    row = row.select("total_spend", "customer_count", blended.alias("blended_cac"), "avg_ltv", "return_rate")
    row = row.withColumn(
        "ltv_to_cac", F.when(F.col("blended_cac") != 0, F.col("avg_ltv") / F.col("blended_cac"))
    )
    return row.select(
        "total_spend",
        "customer_count",
        "blended_cac",
        "avg_ltv",
        "ltv_to_cac",
        "return_rate",
        (F.col("return_rate") < 0.10).alias("return_rate_on_target"),
        F.coalesce(F.col("ltv_to_cac") > 3, F.lit(False)).alias("ltv_cac_on_target"),
    )


def bi_dashboard_export(
    purchases: DataFrame, returns: DataFrame, customers: DataFrame, metrics: DataFrame, performance: DataFrame
) -> DataFrame:
    """One wide purchase-level table with returns, geography, RFM, segment and channel costs.

    A customer with k customers rows has k metrics rows too, so a purchase of
    that customer appears k * k times, as the row-by-row join implies.
    """
    r = returns.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id", "return_date", "return_reason", "refund_amount"
    )
    lines = purchases.join(r, "transaction_id", "left").select(
        *purchases.columns,
        "return_date",
        "return_reason",
        F.col("refund_amount").isNotNull().cast("int").alias("is_returned"),
        F.coalesce(F.col("refund_amount"), F.lit(0).cast("decimal(10,2)")).alias("refund_amount"),
    )
    lines = lines.withColumn("net_revenue", (F.col("total_amount") - F.col("refund_amount")).cast("decimal(11,2)"))
    geo = customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "acquisition_channel", "city", "country"
    )
    rfm = metrics.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "recency", "frequency", "net_monetary", "customer_segment"
    )
    dim = geo.join(rfm, "customer_id")
    costs = performance.select(F.col("channel").alias("acquisition_channel"), "cac", "cpa")
    out = lines.join(dim, "customer_id", "left").join(costs, "acquisition_channel", "left")
    return out.select(
        *purchases.columns,
        "return_date",
        "return_reason",
        "refund_amount",
        "is_returned",
        "net_revenue",
        "acquisition_channel",
        "city",
        "country",
        "recency",
        "frequency",
        "net_monetary",
        "customer_segment",
        "cac",
        "cpa",
    )


# ---------------------------------------------------------------- DuckDB reference statements

_TIER_CTES: tuple[str, ...] = CUSTOMER_METRICS_CTES + (
    """vt_cuts AS (
  SELECT quantile_cont(net_monetary::DOUBLE, 0.33) AS q33, quantile_cont(net_monetary::DOUBLE, 0.66) AS q66,
         coalesce(bool_and(customer_segment IS NULL), true) AS none_set
  FROM customer_metrics)""",
    """segmented AS (
  SELECT m.* REPLACE (CASE WHEN c.none_set THEN
           CASE WHEN m.net_monetary::DOUBLE <= c.q33 THEN 'Low Value'
                WHEN m.net_monetary::DOUBLE <= c.q66 THEN 'Medium Value' ELSE 'High Value' END
         ELSE m.customer_segment END AS customer_segment), c.q33, c.q66
  FROM customer_metrics m CROSS JOIN vt_cuts c)""",
)

VALUE_TIERS_SQL = compose_sql(_TIER_CTES, "SELECT customer_id, net_monetary, customer_segment, q33, q66 FROM segmented")

FACT_CTES: tuple[str, ...] = _TIER_CTES + (
    """fact AS (
  SELECT p.transaction_id, p.customer_id, p.transaction_date, p.product_category, p.size_tier, p.quantity,
         p.price_per_unit, p.discount_percent, p.sales_channel, p.total_amount, r.return_id, r.return_date,
         r.return_reason, r.refund_amount, r.return_id IS NOT NULL AS is_returned,
         s.acquisition_channel, s.customer_segment
  FROM purchases_in p
  LEFT JOIN product_returns_in r ON p.transaction_id = r.transaction_id
  LEFT JOIN segmented s ON p.customer_id = s.customer_id)""",
    """filtered AS (
  SELECT * FROM fact WHERE acquisition_channel IS NOT NULL AND customer_segment IS NOT NULL)""",
)

DASHBOARD_FACT_SQL = compose_sql(FACT_CTES, "SELECT * FROM fact")
MONTHLY_FACT_SQL = compose_sql(FACT_CTES, "SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS transaction_month FROM fact")
FILTERED_FACT_SQL = compose_sql(FACT_CTES, "SELECT * FROM filtered")

FILTER_DOMAINS_SQL = compose_sql(
    FACT_CTES,
    """SELECT 'date_min' AS kind, strftime(min(transaction_date), '%Y-%m-%d') AS value, 1 AS ordinal FROM fact
UNION ALL SELECT 'date_max', strftime(max(transaction_date), '%Y-%m-%d'), 1 FROM fact
UNION ALL SELECT 'channel', value, CAST(row_number() OVER (ORDER BY value) AS INTEGER)
  FROM (SELECT DISTINCT acquisition_channel AS value FROM fact WHERE acquisition_channel IS NOT NULL)
UNION ALL SELECT 'segment', value, CAST(row_number() OVER (ORDER BY value) AS INTEGER)
  FROM (SELECT DISTINCT customer_segment AS value FROM fact WHERE customer_segment IS NOT NULL)""",
)

_KPI_CTE = """kpis AS (
  SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS gross_revenue,
         CAST(coalesce(sum(refund_amount), 0) AS DECIMAL(20,2)) AS total_refunds,
         CAST(coalesce(sum(total_amount), 0) - coalesce(sum(refund_amount), 0) AS DECIMAL(20,2)) AS net_revenue,
         count(*) AS total_transactions, count(*) FILTER (WHERE is_returned) AS returned_transactions,
         CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE is_returned))::DOUBLE / count(*) ELSE 0.0 END
           AS return_rate
  FROM filtered)"""

REVENUE_KPIS_SQL = compose_sql(FACT_CTES + (_KPI_CTE,), "SELECT * FROM kpis")

REVENUE_BRIDGE_SQL = compose_sql(
    FACT_CTES + (_KPI_CTE,),
    """SELECT 1 AS step_order, 'Gross Revenue' AS step, 'absolute' AS measure, gross_revenue AS amount FROM kpis
UNION ALL SELECT 2, 'Refunds', 'relative', CAST(-total_refunds AS DECIMAL(20,2)) FROM kpis
UNION ALL SELECT 3, 'Net Revenue', 'total', net_revenue FROM kpis""",
)

DISCOUNT_BRIDGE_SQL = compose_sql(
    FACT_CTES
    + (
        """db AS (
  SELECT coalesce(sum(quantity * price_per_unit), 0) AS list_revenue, coalesce(sum(total_amount), 0) AS gross,
         coalesce(sum(refund_amount), 0) AS refunds FROM filtered)""",
    ),
    """SELECT 1 AS step_order, 'List Revenue' AS step, CAST(list_revenue AS DECIMAL(20,2)) AS amount FROM db
UNION ALL SELECT 2, 'Discounts', CAST(gross - list_revenue AS DECIMAL(20,2)) FROM db
UNION ALL SELECT 3, 'Refunds', CAST(-refunds AS DECIMAL(20,2)) FROM db
UNION ALL SELECT 4, 'Net Revenue', CAST(gross - refunds AS DECIMAL(20,2)) FROM db""",
)

RETURN_REASONS_SQL = compose_sql(
    FACT_CTES,
    """SELECT return_reason, count(*) AS count, count(*)::DOUBLE / sum(count(*)) OVER () AS share
FROM filtered WHERE is_returned AND return_reason IS NOT NULL GROUP BY return_reason""",
)

REFUND_TREND_MONTHLY_SQL = compose_sql(
    FACT_CTES
    + (
        """m AS (SELECT date_trunc('month', return_date)::DATE AS s, sum(refund_amount) AS amt
  FROM filtered WHERE is_returned AND return_date IS NOT NULL GROUP BY 1)""",
        """cal AS (SELECT unnest(generate_series(min(s), max(s), INTERVAL 1 MONTH))::DATE AS s FROM m)""",
    ),
    """SELECT last_day(cal.s) AS month_end, CAST(coalesce(m.amt, 0) AS DECIMAL(20,2)) AS refund_amount
FROM cal LEFT JOIN m ON cal.s = m.s""",
)

REFUND_TREND_WEEKLY_SQL = compose_sql(
    FACT_CTES
    + (
        """w AS (SELECT date_trunc('week', return_date)::DATE AS s, sum(refund_amount) AS amt
  FROM filtered WHERE is_returned AND return_date IS NOT NULL GROUP BY 1)""",
        """cal AS (SELECT unnest(generate_series(min(s), max(s), INTERVAL 7 DAY))::DATE AS s FROM w)""",
    ),
    """SELECT cal.s AS week_start, CAST(coalesce(w.amt, 0) AS DECIMAL(20,2)) AS refund_amount
FROM cal LEFT JOIN w ON cal.s = w.s""",
)

LTV_CAC_MATRIX_SQL = compose_sql(
    FACT_CTES + CHANNEL_PERFORMANCE_CTES,
    """SELECT s.customer_segment, s.acquisition_channel AS channel,
       sum(s.net_monetary)::DOUBLE / count(s.net_monetary) AS avg_ltv, p.cac, count(*) AS customer_count
FROM segmented s JOIN channel_performance p ON s.acquisition_channel = p.channel
WHERE s.customer_segment IS NOT NULL
GROUP BY s.customer_segment, s.acquisition_channel, p.cac""",
)

RETURN_HEATMAP_SQL = compose_sql(
    FACT_CTES
    + (
        """cells AS (SELECT product_category, size_tier,
    (count(*) FILTER (WHERE is_returned))::DOUBLE / count(*) AS rate
  FROM filtered WHERE product_category IS NOT NULL AND size_tier IS NOT NULL GROUP BY 1, 2)""",
        """sizes AS (SELECT size_tier, CASE size_tier WHEN 'XS' THEN 1 WHEN 'S' THEN 2 WHEN 'M' THEN 3
      WHEN 'L' THEN 4 WHEN 'XL' THEN 5 END AS known FROM (SELECT DISTINCT size_tier FROM cells))""",
        """ordered AS (SELECT size_tier, CAST(coalesce(known, 5 + row_number() OVER (
      PARTITION BY known IS NULL ORDER BY size_tier)) AS INTEGER) AS size_order FROM sizes)""",
    ),
    """SELECT c.product_category, o.size_tier, o.size_order, coalesce(x.rate, 0.0) AS return_rate
FROM (SELECT DISTINCT product_category FROM cells) c CROSS JOIN ordered o
LEFT JOIN cells x ON x.product_category = c.product_category AND x.size_tier = o.size_tier""",
)

FILTERED_RETURNS_SQL = compose_sql(
    FACT_CTES, "SELECT * FROM fact WHERE return_date IS NOT NULL AND sales_channel IS NOT NULL"
)

CHANNEL_SEGMENT_MIX_SQL = compose_sql(
    _TIER_CTES
    + (
        """mix AS (SELECT acquisition_channel, customer_segment, count(*) AS customer_count FROM segmented
  WHERE acquisition_channel IS NOT NULL AND customer_segment IS NOT NULL GROUP BY 1, 2)""",
    ),
    """SELECT acquisition_channel, customer_segment, customer_count,
       customer_count::DOUBLE / sum(customer_count) OVER (PARTITION BY acquisition_channel) AS share,
       sum(customer_count) OVER (PARTITION BY customer_segment)::DOUBLE / sum(customer_count) OVER () AS overall_share,
       (customer_count::DOUBLE / sum(customer_count) OVER (PARTITION BY acquisition_channel))
         / (sum(customer_count) OVER (PARTITION BY customer_segment)::DOUBLE / sum(customer_count) OVER ()) AS lift
FROM mix""",
)

BLENDED_UNIT_ECONOMICS_SQL = compose_sql(
    CUSTOMER_METRICS_CTES
    + (
        """b AS (SELECT
    (SELECT CAST(coalesce(sum(spend), 0) AS DECIMAL(20,2)) FROM marketing_spend_in) AS total_spend,
    (SELECT count(*) FROM customers_in) AS customer_count,
    (SELECT sum(net_monetary)::DOUBLE / count(net_monetary) FROM customer_metrics) AS avg_ltv,
    (SELECT count(r.transaction_id)::DOUBLE / count(*) FROM purchases_in p
       LEFT JOIN product_returns_in r ON p.transaction_id = r.transaction_id) AS return_rate)""",
        """c AS (SELECT *, CASE WHEN customer_count > 0 THEN total_spend::DOUBLE / customer_count END AS blended_cac
  FROM b)""",
        """d AS (SELECT *, CASE WHEN blended_cac <> 0 THEN avg_ltv / blended_cac END AS ltv_to_cac FROM c)""",
    ),
    """SELECT total_spend, customer_count, blended_cac, avg_ltv, ltv_to_cac, return_rate,
       return_rate < 0.10 AS return_rate_on_target, coalesce(ltv_to_cac > 3, false) AS ltv_cac_on_target FROM d""",
)

BI_DASHBOARD_EXPORT_SQL = compose_sql(
    CUSTOMER_METRICS_CTES + CHANNEL_PERFORMANCE_CTES,
    """SELECT p.*, r.return_date, r.return_reason, CAST(coalesce(r.refund_amount, 0) AS DECIMAL(10,2)) AS refund_amount,
       CAST(r.refund_amount IS NOT NULL AS INTEGER) AS is_returned,
       CAST(p.total_amount - coalesce(r.refund_amount, 0) AS DECIMAL(11,2)) AS net_revenue,
       d.acquisition_channel, d.city, d.country, d.recency, d.frequency, d.net_monetary, d.customer_segment,
       cp.cac, cp.cpa
FROM purchases_in p
LEFT JOIN product_returns_in r ON p.transaction_id = r.transaction_id
LEFT JOIN (SELECT c.customer_id, c.acquisition_channel, c.city, c.country, m.recency, m.frequency,
                  m.net_monetary, m.customer_segment
           FROM customers_in c JOIN customer_metrics m ON c.customer_id = m.customer_id) d
  ON p.customer_id = d.customer_id
LEFT JOIN channel_performance cp ON d.acquisition_channel = cp.channel""",
)
