"""Refunds and payments of square orders: net revenue, and orders whose payments don't fit.

Of payments and refunds exported more than once only the newest element counts.
Amounts are in cents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.operators.analytics import completed
from platewise.operators.dedup import POSITION, newest_per_key, non_empty

SETTLED = "COMPLETED"


def _total(amount: Column | str) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0).cast("long"))


def newest_payments(payments: DataFrame) -> DataFrame:
    """(payment_id, order_id, status, paid) of each payment."""
    rows = payments.where(non_empty(F.col("id"))).select(
        F.col("id").alias("payment_id"), "order_id", "status", F.col("total_money.amount").alias("paid"), *POSITION
    )
    return newest_per_key(rows, ["payment_id"]).drop(*POSITION)


def settled_refunds(refunds: DataFrame) -> DataFrame:
    """(refund_id, payment_id, refunded) of each completed refund."""
    rows = refunds.where(non_empty(F.col("id"))).select(
        F.col("id").alias("refund_id"), "payment_id", "status", F.col("amount_money.amount").alias("refunded"), *POSITION
    )
    return newest_per_key(rows, ["refund_id"]).where(F.col("status") == SETTLED).drop("status", *POSITION)


def refunds_by_order(refunds: DataFrame, payments: DataFrame) -> DataFrame:
    """Completed refunds with the order that their payment names; null when no payment is known."""
    orders = newest_payments(payments).select("payment_id", "order_id")
    return settled_refunds(refunds).join(orders, "payment_id", "left")


def _completed_square(gold_orders: DataFrame) -> DataFrame:
    return completed(gold_orders).where(F.col("source_name") == "square").select(F.col("source_order_id").alias("order_id"))


def unmatched_refunds(gold_orders: DataFrame, refunds: DataFrame, payments: DataFrame) -> DataFrame:
    """Completed refunds that lead to no completed order."""
    return refunds_by_order(refunds, payments).join(_completed_square(gold_orders), "order_id", "left_anti")


def net_revenue(gold_orders: DataFrame, refunds: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders, gross revenue, refunds and net revenue per location and UTC month of the order.

    A refund counts in its order's month, whenever it was made.
    """
    returned = refunds_by_order(refunds, payments).groupBy("order_id").agg(_total("refunded").alias("refunded"))
    returned = returned.select(F.lit("square").alias("source_name"), F.col("order_id").alias("source_order_id"), "refunded")
    month = F.trunc("created_at", "month").alias("month")
    sums = (
        completed(gold_orders)
        .join(returned, ["source_name", "source_order_id"], "left")
        .groupBy("location_name", month)
        .agg(F.count(F.lit(1)).alias("orders"), _total("total_amount").alias("gross_revenue"), _total("refunded").alias("refunds"))
    )
    return sums.withColumn("net_revenue", F.col("gross_revenue") - F.col("refunds"))


def payments_without_order(payments: DataFrame) -> DataFrame:
    """Completed payments that name no order."""
    return newest_payments(payments).where((F.col("status") == SETTLED) & ~non_empty(F.col("order_id")))


def payment_reconciliation(orders: DataFrame, payments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Square orders whose completed payments and refunds don't fit the order, with the first finding that applies.

    no_order: the paid order isn't among ``orders``; not_returned: it isn't
    completed, yet money was kept; underpaid and overpaid: a completed order
    collected less, or kept more, than its total.
    """
    settled = newest_payments(payments).where((F.col("status") == SETTLED) & non_empty(F.col("order_id")))
    returned = settled_refunds(refunds).groupBy("payment_id").agg(_total("refunded").alias("refunded"))
    per_order = (
        settled.join(returned, "payment_id", "left")
        .groupBy(F.col("order_id").alias("source_order_id"))
        .agg(_total("paid").alias("collected"), _total("refunded").alias("refunded"))
    )
    known = orders.select("source_order_id", "status", "total_amount", F.lit(True).alias("known"))
    none = F.lit(0).cast("long")
    both = known.join(per_order, "source_order_id", "full_outer").withColumns(
        {"collected": F.coalesce("collected", none), "refunded": F.coalesce("refunded", none)}
    )
    done = F.col("status") == "completed"
    kept = F.col("collected") - F.col("refunded")
    finding = (
        F.when(F.col("known").isNull(), "no_order")
        .when(~done & (kept > 0), "not_returned")
        .when(done & (F.col("collected") < F.col("total_amount")), "underpaid")
        .when(done & (kept > F.col("total_amount")), "overpaid")
    )
    found = both.select("source_order_id", finding.alias("finding"), "status", "total_amount", "collected", "refunded")
    return found.where(F.col("finding").isNotNull())
