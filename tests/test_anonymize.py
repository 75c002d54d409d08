"""The log export against its reference SQL, and what its pseudonyms give away."""

import hmac

import pytest

from accesslens.operators.anonymize import pseudonym, with_rare_withheld
from accesslens.plans import queries as Q
from accesslens.plans.reference_sql import reference_sql
from compare import data_dir, duck, duck_rows, rows_of, spark_rows

SECRET = "made up for this test"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_export_matches_reference_sql(spark, monkeypatch, scale):
    monkeypatch.setenv("LOG_EXPORT_SECRET", SECRET)
    tables = data_dir(scale)
    wanted = duck_rows(duck(tables), reference_sql("anonymized_log_export"))
    named = [(hmac.digest(SECRET.encode(), row[0].encode(), "sha256").hex(), *row[1:]) for row in wanted]
    export = Q.anonymized_log_export(spark, tables)
    assert rows_of(spark_rows(export), 6) == rows_of(named, 6)


def test_pseudonyms_depend_on_the_secret(spark):
    df = spark.createDataFrame([("10.0.0.1",), ("10.0.0.1",), ("10.0.0.01",), (None,)], "ip string")
    ids = [[row[0] for row in df.select(pseudonym("ip", secret)).collect()] for secret in (b"a", b"b")]
    for one, again, other, missing in ids:
        assert one == again != other and missing is None
    assert not set(ids[0][:3]) & set(ids[1][:3])
    assert SECRET not in df.select(pseudonym("ip", SECRET.encode()))._jdf.queryExecution().toString()
    with pytest.raises(ValueError):
        pseudonym("ip", b"")


def test_rare_values_are_withheld(spark):
    rows = [(str(n % 3), "common") for n in range(6)] + [("1", "rare"), ("1", "rare"), ("2", "rare"), ("3", ""), ("4", None)]
    df = spark.createDataFrame(rows, "client_ip string, page string")
    found = sorted((r.client_ip, r.page or "-") for r in with_rare_withheld(df, "page", 3).collect())
    assert found == sorted((client, page if page == "common" else "-") for client, page in rows)
