"""Latency, failures and load of the seller API, from the log of its requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.rankings import ordered_running_totals
from salesmart.session import written

RUN = ["run_date", "endpoint"]
PERCENTILES = (50, 95, 99)


def distinct_requests(log: DataFrame) -> DataFrame:
    """One row per request, with its endpoint and, where it was timed, its latency.

    A request is timed when its reply was complete and the clock was not set back
    meanwhile. The endpoint is the URL without its query string.
    """
    start, end = F.unix_micros("started_at"), F.unix_micros("ended_at")
    return (log.dropDuplicates(["request_id"])
            .select("run_date", F.substring_index("url", "?", 1).alias("endpoint"), "ended_at", "status",
                    start.alias("start"), F.when(end >= start, end - start).alias("latency")))


def latency_percentiles(requests: DataFrame, totals: DataFrame) -> DataFrame:
    """Exact percentiles by rank: the least latency that enough requests do not exceed.

    Equal latencies are counted first. Their running totals are taken over slices of the
    order, so a busy endpoint is dealt over many tasks.
    """
    counts = requests.where("latency IS NOT NULL").groupBy(*RUN, "latency").agg(F.count("*").alias("n"))
    ranked = ordered_running_totals(counts, [F.col("latency")], {"not_above": "n"}, group=RUN)
    return (ranked.join(totals.select(*RUN, "timed"), RUN).groupBy(*RUN)
            .agg(*(F.min(F.when(F.col("not_above") * 100 >= F.col("timed") * p, F.col("latency"))).alias(f"p{p}")
                   for p in PERCENTILES)))


def peak_open(requests: DataFrame) -> DataFrame:
    """The greatest number of timed requests open at one moment.

    Each request adds one at its start and takes one away at its end. The changes of a
    moment are summed first, so a request that ends when another starts is not open with it.
    """
    changes = (requests.where("latency IS NOT NULL")
               .select(*RUN, F.inline(F.array(
                   F.struct(F.col("start").alias("moment"), F.lit(1).alias("change")),
                   F.struct((F.col("start") + F.col("latency")).alias("moment"), F.lit(-1).alias("change")))))
               .groupBy(*RUN, "moment").agg(F.sum("change").alias("change")))
    return (ordered_running_totals(changes, [F.col("moment")], {"open": "change"}, group=RUN)
            .groupBy(*RUN).agg(F.max("open").alias("peak_open")))


def fetch_latency_report(log: DataFrame) -> DataFrame:
    """Requests, failures, latency in milliseconds and peak load per run and endpoint.

    Latencies are NULL and the peak is 0 where no request was timed.
    """
    requests = written(distinct_requests(log), "requests")
    totals = written(requests.groupBy(*RUN).agg(
        F.count("*").alias("requests"), F.count_if(F.col("ended_at").isNull()).alias("unanswered"),
        F.count_if(F.col("status") >= 400).alias("errors"), F.count("latency").alias("timed"),
        F.max("latency").alias("max")), "request-totals")
    return (totals.join(latency_percentiles(requests, totals), RUN, "left").join(peak_open(requests), RUN, "left")
            .select(*RUN, "requests", "unanswered", "errors",
                    *((F.col(c) / 1000).alias(f"{c}_ms") for c in (*(f"p{p}" for p in PERCENTILES), "max")),
                    F.coalesce("peak_open", F.lit(0)).alias("peak_open")))
