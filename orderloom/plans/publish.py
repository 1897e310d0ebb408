"""Order ingestion: pricing, publishing and customer profile updates."""

import logging
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count_if, format_string, xxhash64

from orderloom.functions.money import price_order
from orderloom.operators.keyed import customer_profiles
from orderloom.plans.keyed_tables import CustomerTable
from orderloom.session import run_concurrently

log = logging.getLogger(__name__)


class PublishReport(NamedTuple):
    """Counts of distinct rows published and of those rejected for a null ``customer_id``."""

    published: int
    refused: int


def reprice(events: DataFrame) -> DataFrame:
    """Recompute the three amount columns from price, quantity and discount."""
    amounts = price_order(col("price"), col("quantity"), col("discount_percentage"))
    return events.withColumns(amounts)


def publish_orders(
    events: DataFrame, sink: Callable[[DataFrame, str], None], customers: CustomerTable
) -> PublishReport:
    """Publish each distinct row that has a ``customer_id`` and upsert that customer's profile.

    ``sink`` receives the repriced rows and a batch ID; see ``write_order_stream``. The ID is derived
    from the sequence numbers, so it is stable across retries and sorts higher for later batches.
    """
    has_customer = col("customer_id").isNotNull()
    seq_num = col("sequence_number")
    distinct_events = events.select(seq_num, has_customer.alias("accepted")).distinct()
    counts = [count_if("accepted"), count_if(~col("accepted"))]
    batch_id_expr = format_string(
        "%020d-%016x", F.max(seq_num), bit_xor(xxhash64(seq_num))
    )
    published_count, rejected_count, batch_id = distinct_events.agg(
        *counts, batch_id_expr
    ).first()

    accepted = events.filter(has_customer)
    run_concurrently(
        events.sparkSession,
        lambda: published_count and sink(reprice(accepted), batch_id),
        lambda: customers.merge(customer_profiles(accepted)),
    )
    report = PublishReport(published_count, rejected_count)
    log.info("Published %d orders and refused %d", *report)
    return report
