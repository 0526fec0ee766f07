"""Monthly reports do not depend on the session's time zone."""

import pytest

from verdant.plans.drift import feature_drift_report, prediction_drift_report


@pytest.mark.parametrize("report", [feature_drift_report, prediction_drift_report])
def test_months_are_utc_in_every_time_zone(spark, data_dir, report):
    found = {}
    try:
        for zone in ("UTC", "Pacific/Auckland"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found[zone] = sorted((r.asDict().items() for r in report(spark, f"{data_dir}/sf0.001").collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    months = {dict(row)["month"] for row in found["UTC"]}
    assert months and {dict(row)["month"] for row in found["Pacific/Auckland"]} == months
    rows = {zone: [(dict(r)["month"], dict(r)["rows"]) for r in own] for zone, own in found.items()}
    assert sorted(rows["UTC"]) == sorted(rows["Pacific/Auckland"])
