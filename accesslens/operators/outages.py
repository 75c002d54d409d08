"""What backend outages did to the visitors of the site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.overlaps import overlapping
from accesslens.operators.sessions import active_minutes
from accesslens.session import materialize

_OUTAGE = ["backend_ip", "backend_port", "outage_no"]


def outage_impact(requests: DataFrame, visit_gap: int = 30, outage_gap: int = 5) -> tuple[DataFrame, DataFrame]:
    """One row per outage with the visits it touched, and one per outage and client that met an error in it.

    ``requests`` come from ``service.with_backend``. An outage is a series of 5xx answers for one
    backend, at most ``outage_gap`` minutes apart; a visit one of requests of a client, at most
    ``visit_gap`` minutes apart. Both are numbered by active minutes, so a failed request finds its
    outage and its visit by its minute, and no task holds all requests of a client or backend.
    """
    spark = requests.sparkSession
    dated = requests.where("create_date IS NOT NULL")
    minute = F.date_trunc("minute", "create_date").alias("_minute")
    failed = dated.where(F.col("elb_status_code").rlike(r"^5[0-9]{2}$(?![\r\n])"))
    failed = materialize(failed.select("client_ip", "backend_ip", "backend_port", "create_date", minute), spark, "failed-requests")

    def spans(minutes: DataFrame, keys: list[str], first: str, last: str) -> DataFrame:
        return minutes.groupBy(*keys).agg(F.min("_first").alias(first), F.max("_last").alias(last), F.sum("_n").alias("failed_requests"))

    by_client = materialize(active_minutes(dated, ["client_ip"], visit_gap, "visit_no"), spark, "visit-minutes")
    by_backend = materialize(active_minutes(failed, _OUTAGE[:2], outage_gap, "outage_no"), spark, "outage-minutes")
    visits = materialize(spans(by_client, ["client_ip", "visit_no"], "visit_start", "visit_end").drop("failed_requests"), spark, "visits")
    outages = materialize(spans(by_backend, _OUTAGE, "outage_start", "outage_end"), spark, "outages")

    met = (
        failed.join(by_backend.select(*_OUTAGE, "_minute"), [*_OUTAGE[:2], "_minute"])
        .join(by_client.select("client_ip", "visit_no", "_minute"), ["client_ip", "_minute"])
        .groupBy(*_OUTAGE, "client_ip", "visit_no")
        .agg(F.max("create_date").alias("last_error"))
    )
    met = materialize(met.join(visits, ["client_ip", "visit_no"]), spark, "visits-with-errors")
    hit = met.groupBy(*_OUTAGE).agg(F.count("*").alias("hit_visits"), F.count_if(F.col("last_error") == F.col("visit_end")).alias("ended_visits"))
    present = overlapping(outages.select(*_OUTAGE, "outage_start", "outage_end"), visits, ("outage_start", "outage_end"), ("visit_start", "visit_end"))
    present = present.groupBy(*_OUTAGE).agg(F.count("*").alias("open_visits"))
    impact = outages.join(present, _OUTAGE).join(hit, _OUTAGE)
    clients = met.join(outages, _OUTAGE).select("backend_ip", "backend_port", "outage_start", "client_ip").distinct()
    return impact.select(
        "backend_ip", "backend_port", "outage_start", "outage_end", "failed_requests", "open_visits", "hit_visits", "ended_visits"
    ), clients
