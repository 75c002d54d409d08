"""How well the site answers: response times per page and failing status codes per backend."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.fields import to_double
from accesslens.operators import parse as P

PROCESSING_TIMES = ["request_processing_time", "backend_processing_time", "response_processing_time"]


def page_latency(events: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per page (the URL up to its first '?'): requests, mean response time and approximate percentiles.

    A request is timed if its three processing times are numbers of at least 0. A
    percentile is the latency of a timed request whose rank is off by at most one in
    ``accuracy``. Percentile summaries merge, so a busy page needs no task of its own.
    """
    times = [to_double(name) for name in PROCESSING_TIMES]
    latency = F.when(F.least(*times) >= 0, times[0] + times[1] + times[2])
    for time in times:
        latency = F.when(time.isNotNull(), latency)
    pages = events.select(F.substring_index("req_url", "?", 1).alias("page"), latency.alias("latency"))
    figures = pages.groupBy("page").agg(
        F.count("*").alias("requests"),
        F.count("latency").alias("timed_requests"),
        F.avg("latency").alias("mean_sec"),
        F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy).alias("p"),
    )
    percentiles = [F.get("p", F.lit(n)).alias(name) for n, name in enumerate(["p50_sec", "p95_sec", "p99_sec"])]
    return figures.select("page", "requests", "timed_requests", "mean_sec", *percentiles)


def with_backend(lines: DataFrame) -> DataFrame:
    """Parsed requests with their time, also those for which no backend was reached.

    The balancer then writes a single '-' in place of the backend's address and port; such a
    line is read with '-' for both, so that it counts.
    """
    complete = F.regexp_replace("value", r"^([^ ]* [^ ]* [^ ]*) - ", "$1 -:- ")
    return P.with_event_time(P.parse_requests(lines.select(complete.alias("value"))))


def status_rates(lines: DataFrame) -> DataFrame:
    """Per minute and backend: requests, and the shares of 4xx and 5xx codes of balancer and backend.

    Lines without a backend count under '-'.
    """
    requests = with_backend(lines)

    def share(code: str, first: int) -> Column:
        return F.avg(F.col(code).rlike(f"^{first}[0-9][0-9]$").cast("double"))

    return requests.groupBy(F.date_trunc("minute", "create_date").alias("create_ts"), "backend_ip", "backend_port").agg(
        F.count("*").alias("requests"),
        share("elb_status_code", 4).alias("elb_4xx_share"),
        share("elb_status_code", 5).alias("elb_5xx_share"),
        share("backend_status_code", 4).alias("backend_4xx_share"),
        share("backend_status_code", 5).alias("backend_5xx_share"),
    )


def traffic_subtotals(lines: DataFrame) -> DataFrame:
    """Requests and distinct clients by day, backend and status class, with the subtotals of all eight groupings.

    A column that a subtotal sums over is NULL and its flag true, so the NULL day of
    lines without a valid time differs from the total. The lines are first counted per client. For
    each column in turn, these rows are dealt out by client and column and counted in the groupings that
    keep it; then they are summed over it for the others. So rows move before they are repeated for
    every grouping, and a busy client is spread over many tasks.
    """
    first = F.regexp_extract("elb_status_code", "^([1-5])[0-9]{2}$(?![\\r\\n])", 1)
    status_class = F.when(first == "", "other").otherwise(F.concat(first, F.lit("xx")))
    keys = [F.to_date("create_date").alias("day"), "backend_ip", status_class.alias("status_class")]
    per_client = with_backend(lines).groupBy(*keys, "client_ip").agg(F.count("*").alias("n"))
    flags = {"day": "all_days", "backend_ip": "all_backends", "status_class": "all_classes"}
    by = [*flags, *flags.values()]

    def grouping(kept: tuple[str, ...]) -> Column:
        values = [F.when(F.lit(name in kept), F.col(name)).alias(name) for name in flags if name in left]
        return F.struct(*values, *[F.lit(name not in kept).alias(flag) for name, flag in flags.items()])

    def counted(clients: DataFrame) -> DataFrame:
        totals = clients.groupBy(*[name for name in by if name in clients.columns])
        return totals.agg(F.sum("n").alias("requests"), F.count("client_ip").alias("clients"))

    # A task holds each row once for every grouping, so tasks must not be merged by the size of what they read.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows, left, parts = per_client, list(flags), []
    # The backend comes first, as it has the most values: that spreads a busy client best and leaves the fewest rows.
    for column in ("backend_ip", "day", "status_class"):
        left.remove(column)
        dealt = rows.repartition(tasks, "client_ip", column)
        groupings = [grouping((column, *others)) for size in range(len(left) + 1) for others in combinations(left, size)]
        placed = dealt.select(column, F.inline(F.array(*groupings)), "client_ip", "n")
        parts.append(counted(placed.groupBy(*[c for c in placed.columns if c != "n"]).agg(F.sum("n").alias("n"))))
        rows = dealt.groupBy(*left, "client_ip").agg(F.sum("n").alias("n"))
    # An empty log still has its grand total.
    total = rows.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("requests"), F.count("client_ip").alias("clients"))
    parts.append(total.withColumns({flag: F.lit(True) for flag in flags.values()}))
    table = reduce(lambda some, more: some.unionByName(more, allowMissingColumns=True), parts)
    return table.select(*by, "requests", "clients")
