"""Column expressions for access-log fields.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it runs inside whole-stage codegen with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The 17 fields of a classic load-balancer access-log line, in line order.
FIELD_NAMES = [
    "time_created",
    "elb",
    "client_ip",
    "client_port",
    "backend_ip",
    "backend_port",
    "request_processing_time",
    "backend_processing_time",
    "response_processing_time",
    "elb_status_code",
    "backend_status_code",
    "received_bytes",
    "sent_bytes",
    "request",
    "user_agent",
    "ssl_cipher",
    "ssl_protocol",
]

# The whole-line layout of one log line. Each group is greedy, so an address
# splits at its last colon (IPv6 clients keep their colons). ``$`` alone would
# also match in front of a final line break.
LOG_LINE_PATTERN = (
    r'^(\S+) (\S+) (\S+):(\S+) (\S+):(\S+) (\S+) (\S+) (\S+) (\S+) (\S+) (\S+) (\S+) '
    r'"([^"]*)" "([^"]*)" (\S+) (\S+)$(?![\r\n])'
)

# A request field of exactly three tokens: method, URL, protocol.
REQUEST_PATTERN = r"^(\S+) (\S+) (\S+)$"

# A full date and time of day; a cast alone would also take a year or a bare time.
DATE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}"

# A decimal number; a cast alone would also take type suffixes and hexadecimal.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$(?![\r\n])"

# The numeric fields the models read, cast from their text form.
NUMERIC_FIELDS = [
    "request_processing_time",
    "backend_processing_time",
    "response_processing_time",
    "elb_status_code",
    "backend_status_code",
    "received_bytes",
    "sent_bytes",
]

# The categorical fields the models index by frequency.
CATEGORICAL_FIELDS = ["req_url", "user_agent", "ssl_cipher", "ssl_protocol"]

def line_matches(value: Column | str = "value") -> Column:
    """True when the whole line has the 17-field layout."""
    return F.coalesce(F.col(value) if isinstance(value, str) else value, F.lit("")).rlike(
        LOG_LINE_PATTERN
    )


def with_cut_line(lines: DataFrame) -> DataFrame:
    """Adds ``_head``, ``_quoted`` and ``_tls``, the pieces that ``field_columns`` reads the fields from.

    The pattern only tests the line. A matching one has single spaces between its
    first eleven tokens, quotes around the next two fields and two tokens after them,
    so plain splits with a limit find the same fields. All three are NULL for other lines.
    """
    cut = lines.withColumn("_head", F.when(line_matches(), F.split("value", " ", 12)))
    cut = cut.withColumn("_quoted", F.split(F.get("_head", F.lit(11)), '"', 5))
    return cut.withColumn("_tls", F.split(F.get("_quoted", F.lit(4)), " "))


def _address(token: Column) -> list[Column]:
    """Host and port of an address, which splits at its last colon that has something after it."""
    port = F.substring_index(token, ":", -1)
    host = F.substring(token, F.lit(1), F.length(token) - F.length(port) - 1)
    odd, ends = r"^(\S+):(\S+)$", token.endswith(":")
    return [F.when(ends, F.regexp_extract(token, odd, n)).otherwise(part) for n, part in ((1, host), (2, port))]


def field_columns() -> list[Column]:
    """The 17 named string columns of a line cut by ``with_cut_line``; '' where the line did not match."""
    head = [F.get("_head", F.lit(n)) for n in range(11)]
    quoted = [F.get("_quoted", F.lit(n)) for n in (1, 3)]
    tls = [F.get("_tls", F.lit(n)) for n in (1, 2)]
    fields = [*head[:2], *_address(head[2]), *_address(head[3]), *head[4:], *quoted, *tls]
    return [F.coalesce(field, F.lit("")).alias(name) for field, name in zip(fields, FIELD_NAMES, strict=True)]


def request_part(request: Column | str, index: int) -> Column:
    """Token ``index`` (1 method, 2 URL, 3 protocol) of a three-token request, else ''."""
    r = F.col(request) if isinstance(request, str) else request
    return F.regexp_extract(F.coalesce(r, F.lit("")), REQUEST_PATTERN, index)


def event_time(time_created: Column | str = "time_created") -> Column:
    """The ISO-8601 time field as a timestamp; NULL when it is not a real instant.

    ``try_cast`` keeps ANSI mode on and turns hour 27 or month 00 into NULL;
    a year before 1 (such as 0000) is not a real instant either.
    """
    t = F.col(time_created) if isinstance(time_created, str) else time_created
    ts = t.try_cast("timestamp")
    return F.when(t.rlike(DATE_TIME_PATTERN) & (F.year(ts) >= 1), ts)


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of a timestamp (sub-second part dropped)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_seconds(c)


def to_double(text: Column | str) -> Column:
    """A decimal text as a double; NULL for text that is not a number such as '' or '-'."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.cast("string").rlike(DECIMAL_PATTERN), c.try_cast("double"))


def split_bucket(key: Column | str, seed: int = 12345, buckets: int = 10) -> Column:
    """A deterministic bucket in [0, buckets) for a key.

    The bucket is the first eight hex digits of md5('<seed>:' || key), read as
    an unsigned integer, modulo ``buckets``. It does not depend on
    partitioning, so any engine can reproduce it.
    """
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % buckets).cast("int")
