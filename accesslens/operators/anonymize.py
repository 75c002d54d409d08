"""An export of the log that doesn't tell who made a request.

Client addresses become keyed pseudonyms, query strings are cut off, and pages
and user agents that only few clients have are withheld. The key never enters
a column or a query plan: it travels with the function that applies it.
"""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.fields import request_part
from accesslens.operators.joins import sized_join
from accesslens.operators.sessions import client_summary, join_client_summary, with_elapsed
from accesslens.session import materialize

EXPORT_COLUMNS = ["client_id", "create_date", "elapsed_sec", "method", "page", "elb_status_code", "sent_bytes", "user_agent"]


def pseudonym(address: Column | str, secret: bytes) -> Column:
    """HMAC-SHA256 of the address under ``secret``, in hexadecimal: equal for equal addresses only.

    Without the secret an address can neither be computed nor tested, although there are few of them.
    """
    if not secret:
        raise ValueError("the secret must not be empty")

    @F.pandas_udf("string")
    def client_id(addresses: pd.Series) -> pd.Series:
        names = {a: hmac.digest(secret, a.encode(), "sha256").hex() for a in addresses.dropna().unique()}
        return addresses.map(names).astype(object)

    return client_id(address)


def with_rare_withheld(rows: DataFrame, column: str, clients: int, counted: DataFrame | None = None) -> DataFrame:
    """``rows`` with NULL in ``column`` where fewer than ``clients`` distinct clients have that value.

    The clients are counted in ``counted``, by default in ``rows``.
    """
    counted = rows if counted is None else counted
    common = counted.groupBy(column).agg(F.count_distinct("client_ip").alias("_clients")).where(F.col("_clients") >= clients)
    joined = sized_join(rows, common, column, name="common-values")
    return joined.withColumn(column, F.when(F.col("_clients").isNotNull(), F.col(column))).drop("_clients")


def anonymized(events: DataFrame, secret: bytes, clients: int = 5) -> DataFrame:
    """One row per parsed request, repeats included, without what could identify a client.

    Lines that don't parse are left out, since they may hold an address anywhere. The few
    columns needed are written once to the shared work folder, so the log is parsed once.
    """
    narrow = events.where(F.col("client_ip") != "").select(
        "client_ip",
        "create_date",
        request_part("request", 1).alias("method"),
        F.substring_index("req_url", "?", 1).alias("page"),
        "elb_status_code",
        "sent_bytes",
        "user_agent",
    )
    rows = materialize(narrow, events.sparkSession, "export-input")
    first = client_summary(rows).select("client_ip", F.col("first_seen").alias("min_date"))
    dated = with_elapsed(join_client_summary(rows, first))
    for column in ("page", "user_agent"):
        dated = with_rare_withheld(dated, column, clients, counted=rows)
    return dated.withColumn("client_id", pseudonym("client_ip", secret)).select(*EXPORT_COLUMNS)
