"""Rendering made-up access-log lines for tests."""

import datetime as dt

from pyspark.sql import types as T

BASE = {
    "time": "2024-01-01T01:05:00.900000Z",
    "elb": "shop-lb",
    "client": "192.0.2.1:5001",
    "backend": "10.1.0.1:80",
    "times": "0.000020 0.006550 0.000010",
    "status": "200 200",
    "bytes": "0 512",
    "request": "GET /a HTTP/1.1",
    "agent": "Agent/1.0 (test)",
    "tls": "CIPHER-1 TLSv1.2",
}


def render(**changes) -> str:
    f = {**BASE, **changes}
    return (
        f'{f["time"]} {f["elb"]} {f["client"]} {f["backend"]} {f["times"]} {f["status"]} '
        f'{f["bytes"]} "{f["request"]}" "{f["agent"]}" {f["tls"]}'
    )


LINE_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("batch_hour", T.TimestampType()),
    ]
)

HOUR = dt.datetime(2024, 1, 1, 0, 0)


def lines_df(spark, values, source_file="landing/test/file-00.log", batch_hour=HOUR):
    return spark.createDataFrame([(v, source_file, batch_hour) for v in values], LINE_SCHEMA)
