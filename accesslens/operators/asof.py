"""As-of join: for each row, the latest earlier mark with the same key.

Time is cut into buckets. A window looks for the mark within the bucket of the row; the
last mark of each bucket is handed on to the next ones through a second, small
window over the buckets. So no task holds the whole history of a busy key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.operators.joins import sized_join
from accesslens.session import materialize


def with_last_before(
    rows: DataFrame, marks: DataFrame, on: list[str], at: str, take: str, into: tuple[str, str], bucket_seconds: int = 3600
) -> DataFrame:
    """``rows`` with the time and the ``take`` column of the latest of ``marks`` strictly before each.

    Both sides have the key columns ``on`` and the timestamp ``at``; ``into`` names the two
    new columns, which are NULL where no mark comes before. Among marks of one instant the smallest
    ``take`` counts. Keys compare exactly; a NULL key has no mark.
    """
    micros, bucket = F.unix_micros(at), F.floor(F.unix_micros(at) / (bucket_seconds * 1_000_000))
    marked = marks.where(F.col(at).isNotNull()).groupBy(*on, at).agg(F.min(take).alias("_take"))
    marked = marked.select(*on, micros.alias("_at"), bucket.alias("_bucket"), F.struct(micros.alias("at"), "_take").alias("_mark"))
    asked = rows.select(*on, micros.alias("_at"), bucket.alias("_bucket"), F.struct(*rows.columns).alias("_row"))
    # Written once, since both windows read it.
    both = materialize(asked.unionByName(marked, allowMissingColumns=True), rows.sparkSession, "as-of-rows")

    before = Window.partitionBy(*on, "_bucket").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("_within", F.max("_mark").over(before)).where("_row IS NOT NULL").drop("_mark")
    earlier = Window.partitionBy(*on).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = both.groupBy(*on, "_bucket").agg(F.max("_mark").alias("_last"))
    handed_on = handed_on.withColumn("_earlier", F.max("_last").over(earlier)).drop("_last")
    last = F.coalesce("_within", "_earlier")
    return sized_join(found, handed_on, [*on, "_bucket"], name="handed-on-marks").select(
        "_row.*", F.timestamp_micros(last["at"]).alias(into[0]), last["_take"].alias(into[1])
    )


def last_good_before_failure(events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Each failed answer (5xx) of a backend with the time and request of its last good one (2xx or 3xx) before."""
    backend = ["backend_ip", "backend_port"]
    dated = events.where("create_date IS NOT NULL")
    failed = dated.where(F.col("backend_status_code").rlike("^5[0-9]{2}$")).select("value", "create_date", *backend)
    good = dated.where(F.col("backend_status_code").rlike("^[23][0-9]{2}$"))
    return with_last_before(
        failed, good, backend, "create_date", "request", ("last_good_date", "last_good_request"), bucket_seconds
    )
