"""Account review fan-out job: one parent workflow per customer and one child workflow per order."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import payload
from wakeline.functions.times import timestamp_lit
from wakeline.jobs.fan_out import FanOutSpec, add_item_numbers, scatter_gather
from wakeline.jobs.ledger import Step
from wakeline.plans.joins import salted_lookup_join, prefilter_by_keys
from wakeline.plans.scratch import materialize
from wakeline.sources.history import Workspace

_DATE_TAG = "time/local-date"


def _review_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each order's line count, suppliers and latest ship date, or an error if it has no lines."""
    output_fields = {
        "~:lines": F.count("*"),
        "~:suppliers": F.sort_array(F.collect_set("l_suppkey")),
        "~:shipped": payload.with_tag(
            _DATE_TAG, F.max(F.col("l_shipdate").cast("date")).cast("string")
        ),
    }
    order_lines = prefilter_by_keys(
        lines.withColumnRenamed("l_orderkey", "o_orderkey"), orders, ["o_orderkey"]
    )
    reviews = order_lines.groupBy("o_orderkey").agg(
        payload.write_object(output_fields).alias("output")
    )
    error = F.when(F.isnull("output"), payload.write_error("the order has no lines"))
    return orders.join(reviews, "o_orderkey", "left").select(
        "workflow_id", "output", error.alias("error")
    )


def _parse_review(output: Column) -> Column:
    review = F.struct(
        payload.as_integer(payload.get_field(output, "~:lines")).alias("lines"),
        payload.get_field(output, "~:suppliers")
        .try_cast("array<bigint>")
        .alias("suppliers"),
        payload.get_field(output, "~:shipped", payload.TAG_PREFIX + _DATE_TAG)
        .try_cast("date")
        .alias("shipped"),
    )
    return F.when(payload.is_object(output), review)


def _aggregate_reviews(reviews: DataFrame) -> DataFrame:
    """Aggregate per account, exploding suppliers to avoid one large array. Count lines only on an order's first row."""
    exploded = reviews.select(
        "parent_id",
        "value.*",
        F.posexplode_outer("value.suppliers").alias("index", "supplier"),
    )
    return exploded.groupBy("parent_id").agg(
        F.sum(F.when(F.col("index") > 0, 0).otherwise(F.col("lines"))).alias(
            "line_count"
        ),
        F.countDistinct("supplier").alias("suppliers"),
        F.max("shipped").alias("last_shipped"),
    )


def _account_id(customer_key: str) -> Column:
    return F.concat(F.lit("account-"), F.col(customer_key).cast("string"))


def review_accounts(workspace: Workspace, now: datetime) -> DataFrame:
    """Run one parent workflow per customer and return the parents. Orders with no matching customer are quarantined."""
    customers = workspace.source.read("customer").select("c_custkey")
    account_lookup = customers.select(
        F.col("c_custkey").alias("o_custkey"),
        _account_id("c_custkey").alias("parent_id"),
    )
    orders = workspace.source.read("orders").select("o_orderkey", "o_custkey")
    orders = materialize(
        salted_lookup_join(orders, account_lookup, "o_custkey", "o_orderkey")
    )

    reason = (
        F.when(F.isnull("o_custkey"), "no_customer")
        .otherwise("unknown_customer")
        .alias("reason")
    )
    unmatched_orders = orders.filter(F.isnull("parent_id")).select(
        "o_orderkey", "o_custkey", reason
    )
    workspace.quarantine("orders", ["o_orderkey"]).insert_missing(unmatched_orders)

    parents = customers.select(
        _account_id("c_custkey").alias("workflow_id"),
        payload.write_object({"~:customer": F.col("c_custkey")}).alias("input"),
        timestamp_lit(now).alias("requested_at"),
    )
    items = add_item_numbers(
        orders.filter(F.isnotnull("parent_id")).drop("o_custkey"), "o_orderkey"
    ).withColumns(
        {
            "workflow_id": F.concat_ws("|", "parent_id", "o_orderkey"),
            "input": payload.write_object({"~:order": F.col("o_orderkey")}),
        }
    )
    spec = FanOutSpec(
        parent_key="sales/review-account",
        child_key="sales/review-order",
        step=Step(
            0,
            "review",
            partial(_review_orders, lines=workspace.source.read("lineitem")),
        ),
        read=_parse_review,
        gather=_aggregate_reviews,
        without_results={"line_count": 0, "suppliers": 0},
    )
    return scatter_gather(workspace, parents, items, spec, now)[0]
