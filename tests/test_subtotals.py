"""Traffic subtotals: what every grouping counts, and how its clients are held."""

from accesslens.operators.service import traffic_subtotals
from lines import lines_df, render


def test_clients_are_dealt_out_before_the_groupings_count_them(spark):
    """Made-up lines of two clients, one of which meets two backends."""
    lines = [render(client="192.0.2.1:1"), render(client="192.0.2.2:1"), render(client="192.0.2.1:1", backend="10.0.0.9:80")]
    totals = traffic_subtotals(lines_df(spark, lines))
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan and "RepartitionByExpression" in plan
    rows = {(row.backend_ip, row.requests, row.clients) for row in totals.where("all_days AND all_classes").collect()}
    assert {(None, 3, 2), ("10.0.0.9", 1, 1)} < rows and len(rows) == 3


def test_rows_move_before_they_are_repeated_for_every_grouping(spark):
    """Made-up lines: a client that comes again, one without a valid time, and a line that isn't parsed."""
    lines = [render(), render(), render(time="never"), render(status="404 404"), render(client="192.0.2.2:1"), "made up", "made up", None]
    totals = traffic_subtotals(lines_df(spark, lines))
    plan = totals._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("inline(") < plan.index("RepartitionByExpression")
    found = {(row.day is None, row.all_days, row.requests, row.clients) for row in totals.where("all_backends AND all_classes").collect()}
    assert found == {(True, True, 8, 3), (True, False, 4, 2), (False, False, 4, 2)}


def test_an_empty_log_has_its_grand_total(spark):
    (row,) = traffic_subtotals(lines_df(spark, [])).collect()
    assert (row.all_days, row.all_backends, row.all_classes, row.requests, row.clients) == (True, True, True, 0, 0)
