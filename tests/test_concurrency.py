"""Peak concurrency does not depend on the session time zone."""

import datetime as dt

import pytest

from veloflow.operators.concurrency import peak_concurrent_rides
from veloflow.session import session_conf


@pytest.mark.parametrize("zone", ["UTC", "America/Chicago"])
def test_rides_in_the_hour_that_daylight_saving_skips(spark, zone):
    at = lambda h, m: dt.datetime(2024, 3, 10, h, m)
    # Made-up rides: two overlap after two o'clock, the third begins an hour later.
    rides = [(at(2, 5), at(2, 50)), (at(2, 30), at(2, 45)), (at(3, 5), at(3, 30))]
    with session_conf(spark, {"spark.sql.session.timeZone": zone}):
        df = spark.createDataFrame(rides, "started_at timestamp_ntz, ended_at timestamp_ntz")
        rows = peak_concurrent_rides(df).collect()
    assert [(r.peak, r.peak_at) for r in rows] == [(2, at(2, 30))]
