"""Query-string parameters of the requested pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def decoded(text: Column) -> Column:
    """A part of a query string with '+' as a space and %XX as a byte of UTF-8.

    A text with a '%' that isn't followed by two hexadecimal digits, or whose bytes aren't valid
    UTF-8, stays as written.
    """
    broken = text.rlike("%(?![0-9A-Fa-f]{2})")
    plain = F.try_url_decode(F.when(~broken, text))
    # Invalid bytes are decoded to U+FFFD; more of these than were written mean invalid bytes.
    written = F.regexp_count(text, F.lit("(?i)�|%EF%BF%BD"))
    return F.when(F.regexp_count(plain, F.lit("�")) == written, plain).otherwise(text)


def query_parameters(url: str = "req_url") -> Column:
    """The parameters of a URL in order, as an array of ``name`` and ``value``; a name may repeat."""
    query = F.regexp_extract(url, r"(?s)\?(.*)$", 1)
    pieces = F.filter(F.split(query, "&", -1), lambda piece: piece != "")

    def pair(piece: Column) -> Column:
        name = F.substring_index(piece, "=", 1)
        value = F.substring(piece, F.length(name) + 2, F.length(piece))
        return F.struct(decoded(name).alias("name"), decoded(value).alias("value"))

    return F.transform(pieces, pair)


def parameter_report(events: DataFrame) -> DataFrame:
    """Per page and parameter: requests with it, its distinct values and the commonest one.

    Values are counted before they are ranked, so a busy page needs no task of its own.
    """
    page = F.substring_index("req_url", "?", 1).alias("page")
    parameters = events.where(F.contains("req_url", F.lit("?"))).select(page, query_parameters().alias("all"))
    each = parameters.select("page", F.transform("all", lambda p: p["name"]).alias("names"), F.posexplode("all").alias("at", "one"))
    first = (F.array_position("names", F.col("one.name")) == F.col("at") + 1).cast("bigint")
    values = each.groupBy("page", F.col("one.name").alias("parameter"), F.col("one.value").alias("value")).agg(
        F.count("*").alias("n"), F.sum(first).alias("requests")
    )
    top = F.min(F.struct((-F.col("n")).alias("rank"), "value")).alias("top")
    return (
        values.groupBy("page", "parameter")
        .agg(F.sum("requests").alias("requests"), F.count("*").alias("distinct_values"), top)
        .select("page", "parameter", "requests", "distinct_values", F.col("top.value").alias("top_value"), (-F.col("top.rank")).alias("top_count"))
    )
