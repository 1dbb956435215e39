"""The report's CSV folders read back equal to the analyses they hold."""

from casefile import jobs
from casefile.sources.sinks import read_csv


def test_report_round_trip(spark, odd):
    listing = {r["analysis"]: (r["rows"], r["folder"]) for r in jobs.analytics_report(spark, odd).collect()}
    assert len(listing) == 15
    rows, folder = listing["count_by_state"]
    back = read_csv(spark, folder, "state string, n bigint").collect()
    expected = jobs.count_by_state(spark, odd).collect()
    assert rows == len(expected)
    assert sorted(tuple(r) for r in back if r["state"] is not None) == \
        sorted(tuple(r) for r in expected if r["state"] is not None)
    rows, folder = listing["count_by_month"]
    back = read_csv(spark, folder, "month int, n bigint").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in jobs.count_by_month(spark, odd).collect()]


def test_export_twice_leaves_one_copy(spark, odd):
    first = jobs.export_results(spark, odd).collect()
    second = jobs.export_results(spark, odd).collect()
    expected = jobs.count_by_state(spark, odd).collect()
    assert len(first) == len(second) == len(expected)
    assert sorted((r["state"] or "", r["n"]) for r in second) == sorted((r["state"] or "", r["n"]) for r in expected)
