"""Traffic aggregations and host connectivity analysis over typed flow records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.aggregates import build_hll_sketch, total
from millrace.functions.cells import to_address, to_compact_time
from millrace.functions.structs import evaluate_once
from millrace.functions.times import hour_start
from millrace.jobs.flows.layout import FIELDS_BY_NAME
from millrace.operators.components import (
    symmetrize_links,
    connected_components,
    distinct_links,
)
from millrace.operators.joins import join_summary
from millrace.workspace import materialize


def _select_valid_endpoints(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Select the records with a valid ``source_address``. An invalid ``destination`` becomes null."""
    source = to_address(F.col("ip_string1"))
    destination = to_address(F.col("ip_string2"))
    addresses = evaluate_once(source_address=source, destination=destination)
    return records.select(addresses, *passthrough_columns).filter(
        "source_address IS NOT NULL"
    )


def aggregate_hourly_traffic(records: DataFrame) -> DataFrame:
    """Compute flow count, bytes, distinct destinations and the most frequent port per source address and hour.

    Records are pre-aggregated by destination and by port to mitigate skew from high-volume sources. No task has to
    hold a full hour's destinations or ports in memory.
    """
    group_keys = ["source_address", "hour_start"]
    size_field = FIELDS_BY_NAME["data_length_bytes_uint16"]
    flows = (
        _select_valid_endpoints(records, "timestamp", "port_uint16_2", size_field.name)
        .select("*", evaluate_once(time=to_compact_time(F.col("timestamp"))))
        .filter("time IS NOT NULL")
        .withColumns(
            {
                "hour_start": hour_start(F.col("time")),
                "port": F.col("port_uint16_2").cast("bigint"),
            }
        )
    )
    partial_aggregates = flows.groupingSets(
        [[*group_keys, "destination"], [*group_keys, "port"]],
        *group_keys,
        "destination",
        "port"
    ).agg(
        (F.grouping("port") == 0).alias("per_port"),
        F.count("*").alias("flows"),
        F.sum(F.when(F.expr(size_field.in_range()), F.col(size_field.name))).alias(
            "data_bytes"
        ),
    )
    top_port = F.min(F.when(F.isnotnull("port"), F.struct(-F.col("flows"), "port")))
    return partial_aggregates.groupBy(*group_keys).agg(
        total(F.when(F.col("per_port"), F.col("flows"))).alias("flows"),
        total(F.when(F.col("per_port"), F.col("data_bytes"))).alias("data_bytes"),
        F.count("destination").alias("destinations"),
        top_port["port"].cast("int").alias("top_port"),
    )


def find_heavy_hitters(records: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the sources that send at least ``min_share`` of all flows, with approximate distinct destination counts.

    A fixed-size frequent-items sketch finds candidates with no false negatives. A second pass computes exact flow
    counts for the candidates only, so the long tail of low-volume sources is never shuffled.
    """
    flows = materialize(_select_valid_endpoints(records), "endpoints")
    candidates = flows.freqItems(["source_address"], support=min_share / 2).first()[0]
    total_flows = flows.count()
    return (
        flows.filter(F.col("source_address").isin(candidates))
        .groupBy("source_address")
        .agg(
            F.count("*").alias("flows"),
            F.hll_sketch_estimate(build_hll_sketch("destination")).alias(
                "destinations"
            ),
        )
        .withColumn("total_flows", F.lit(total_flows).cast("bigint"))
        .filter(F.col("flows") / F.col("total_flows") >= min_share)
    )


def find_connected_hosts(records: DataFrame) -> DataFrame:
    """Return each host with its number of direct ``peers`` and the ID and size of its connected component.

    ``group_id`` is the lexicographically smallest address in the component.
    """
    pairs = _select_valid_endpoints(records).filter("destination IS NOT NULL")
    links = materialize(distinct_links(pairs, "source_address", "destination"), "links")
    peer_counts = (
        symmetrize_links(links)
        .groupBy("node")
        .agg(F.count_if(F.col("node") != F.col("neighbour")).alias("peers"))
    )
    hosts = materialize(connected_components(links).join(peer_counts, "node"), "hosts")
    components = hosts.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_summary(hosts, components, ["component"]).selectExpr(
        "node AS host", "group_id", "group_size", "peers"
    )


def aggregate_daily_port_traffic(records: DataFrame) -> DataFrame:
    """Aggregate flows and bytes per day and destination port. Invalid timestamps and missing ports group under null."""
    flow_date = to_compact_time(F.col("timestamp")).cast("date")
    return records.groupBy(
        flow_date.alias("flow_date"), F.col("port_uint16_2").alias("destination_port")
    ).agg(
        F.count("*").alias("flows"),
        total("data_length_bytes_uint16").alias("data_bytes"),
    )
