"""A fan-out workflow that computes the squares of 1 to n and their sum for each request."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import payload
from wakeline.functions.status import SUCCESS, has_status
from wakeline.jobs.fan_out import FanOutSpec, gather_with_aggregates, scatter_gather
from wakeline.jobs.ledger import Step, StepFn
from wakeline.jobs.runs import get_pending_requests
from wakeline.plans.joins import get_shuffle_partitions
from wakeline.sources.history import Workspace

_DEFAULT_ITEM_COUNT = 5
_ITEMS_PER_BLOCK = 4_096


def square_items(items: DataFrame) -> DataFrame:
    """Square each ``item``. This is the default step function for :func:`run_squares`."""
    result = payload.write_object(
        {"~:item": F.col("item"), "~:squared": F.try_multiply("item", "item")}
    )
    return items.select("workflow_id", result.alias("output"))


def _parse_item_count(argument: Column) -> Column:
    raw_count = payload.get_field(argument, "~:n")
    return F.when(raw_count.isNull(), _DEFAULT_ITEM_COUNT).otherwise(
        payload.as_integer(raw_count)
    )


def _generate_items(requests: DataFrame) -> DataFrame:
    """Generate one row per child, repartitioning by block to keep parallelism high even with few parents."""
    block_end = F.least(F.col("block") + _ITEMS_PER_BLOCK - 1, "n_items")
    return (
        requests.filter(F.col("n_items") > 0)
        .select(F.col("workflow_id").alias("parent_id"), "requested_at", "n_items")
        .withColumn(
            "block", F.explode(F.sequence(F.lit(1), "n_items", F.lit(_ITEMS_PER_BLOCK)))
        )
        .repartition(get_shuffle_partitions(requests), "parent_id", "block")
        .withColumn("item", F.explode(F.sequence("block", block_end)))
        .withColumn(
            "workflow_id",
            F.concat("parent_id", F.lit("|item-"), F.col("item").cast("string")),
        )
        .withColumn("input", payload.write_object({"~:item": F.col("item")}))
    )


def _collect_squares(children: DataFrame) -> DataFrame:
    """Collect each parent's child values in item order, aggregating first by block and then by parent."""
    blocks = children.groupBy("parent_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("item", "value")))["value"].alias("values")
    )
    return blocks.groupBy(F.col("parent_id").alias("workflow_id")).agg(
        F.flatten(
            F.sort_array(F.collect_list(F.struct("block", "values")))["values"]
        ).alias("squares")
    )


def run_squares(
    workspace: Workspace,
    workflow_key: str,
    now: datetime,
    step_fn: StepFn = square_items,
) -> DataFrame:
    """Run all pending requests for ``workflow_key`` and return one row per parent.

    ``step_fn`` receives the children with no recorded result, including their ``item``, and must set the integer
    ``~:squared`` in each output. The ``squares`` array is built only for the returned rows, so all of a parent's
    steps and statuses are written even if its results are too large for a single value.
    """
    requests = get_pending_requests(
        workspace, workflow_key, n=_parse_item_count
    ).withColumn("n_items", F.greatest("n", F.lit(0)))
    fan_out = FanOutSpec(
        parent_key=workflow_key,
        child_key="/".join([*workflow_key.split("/", 1)[:-1], "square-item"]),
        step=Step(0, "square", step_fn),
        read=lambda output: payload.as_integer(payload.get_field(output, "~:squared")),
        gather=gather_with_aggregates(
            total=F.sum(F.col("value").cast("decimal(20, 0)")).try_cast("long")
        ),
        without_results={"total": 0},
    )
    parents, children = scatter_gather(
        workspace, requests, _generate_items(requests), fan_out, now
    )
    return parents.join(_collect_squares(children), "workflow_id", "left").select(
        "workflow_id",
        "n_items",
        F.col("replayed_children").alias("replayed_items"),
        F.coalesce("squares", F.array()).alias("squares"),
        "status",
        F.when(has_status(SUCCESS), F.col("total")).alias("sum_of_squares"),
    )
