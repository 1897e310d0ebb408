"""Audit counts for the streaming job, computed only from its stored output."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    from_json,
    get_json_object,
    json_array_length,
    json_object_keys,
    lit,
    size,
    zeroifnull,
)

from orderloom.functions.dates import date_key
from orderloom.operators.stream_records import (
    DISPLACED_FIELD,
    LINEAGE_FIELD,
    STREAM_FIELDS,
)
from orderloom.schemas import DOUBLE, LONG, STRING, struct_of
from orderloom.sources import lake
from orderloom.streaming.order_job import OrderSinks


def count_landed_records(sinks: OrderSinks) -> DataFrame:
    """Count both lake zones' records per date partition, with order, amount and field totals."""
    partition_date = date_key(lake.folder_day(col("file_path"))).alias("date_key")
    array_stats = (
        lake.read_lines(sinks.spark, sinks.array_zone)
        .groupBy(partition_date)
        .agg(F.sum(json_array_length("line_text")).alias("array_records"))
    )
    displaced = json_object_keys(get_json_object("line_text", f"$.{DISPLACED_FIELD}"))
    n_added_fields = (
        len(STREAM_FIELDS) + sinks.lineage - zeroifnull(array_size(displaced) - 1)
    )
    line_stats = (
        lake.read_lines(sinks.spark, sinks.line_zone)
        .select(
            partition_date,
            from_json(
                "line_text", struct_of(order_id=STRING, total_amount=DOUBLE)
            ).alias("order"),
            (size(json_object_keys("line_text")) - n_added_fields).alias("fields"),
        )
        .groupBy("date_key")
        .agg(
            count("*").alias("line_records"),
            count_distinct("order.order_id").alias("distinct_orders"),
            F.sum("order.total_amount").alias("amount_sum"),
            F.sum("fields").alias("payload_fields"),
        )
    )
    return array_stats.join(line_stats, "date_key", "full").fillna(0)


def count_delivered_records(sinks: OrderSinks) -> DataFrame:
    """Count each delivery's records in the lake, the dead-letter sink and the keyed table."""
    lineage = from_json("line_text", struct_of(**{LINEAGE_FIELD: LONG}))[LINEAGE_FIELD]
    landed = lake.read_lines(sinks.spark, sinks.line_zone).withColumn(
        "batch_id", lineage
    )
    sink_dfs = {
        "landed_records": landed,
        "dead_letters": sinks.dead_letters(),
        "current_orders": sinks.orders.read(),
    }
    tagged = [
        df.select("batch_id", lit(sink).alias("place")) for sink, df in sink_dfs.items()
    ]
    counts = [count_if(col("place") == sink).alias(sink) for sink in sink_dfs]
    return reduce(DataFrame.union, tagged).groupBy("batch_id").agg(*counts)
