"""Chart colours and relative volume by time of day, on small worked rows."""

import base64
from datetime import date, datetime, timedelta

from tapewise.operators.charts import DOWN_COLOUR, UP_COLOUR, chart_points, sparklines
from tapewise.plans.indicators import rvol_by_time_of_day


def test_sparkline_colour_follows_the_first_and_last_close(spark):
    closes = {"UP": [1.0, 3.0, 2.0], "FLAT": [2.0, 1.0, 2.0], "DOWN": [2.0, 3.0, 1.0], "ONE": [1.0]}
    rows = [(s, datetime(2025, 6, 3, 14, 5 * i), c, None) for s, values in closes.items() for i, c in enumerate(values)]
    points = chart_points(spark.createDataFrame(rows, "symbol string, ts timestamp, close double, vwap double"))

    def colours(strict):
        images = {r["symbol"]: r["chart_img"] for r in sparklines(points, strict).collect()}
        return {s: UP_COLOUR if UP_COLOUR in base64.b64decode(i.split(",")[1]).decode() else DOWN_COLOUR for s, i in images.items()}

    assert colours(False) == {"UP": UP_COLOUR, "FLAT": UP_COLOUR, "DOWN": DOWN_COLOUR}
    assert colours(True) == {"UP": UP_COLOUR, "FLAT": DOWN_COLOUR, "DOWN": DOWN_COLOUR}


def test_relative_volume_by_time_of_day(spark):
    # the clock changes between the sessions, so equal local times are an hour apart in UTC
    first, second = datetime(2025, 3, 7, 14, 30), datetime(2025, 3, 10, 13, 30)
    rows = [("A", first, 1000.0, date(2025, 3, 7), 2, True), ("A", first + timedelta(minutes=5), 100.0, date(2025, 3, 7), 2, True),
            ("A", first + timedelta(minutes=10), 50.0, date(2025, 3, 7), 2, False),
            ("A", second, 500.0, date(2025, 3, 10), 1, True), ("A", second + timedelta(minutes=5), 300.0, date(2025, 3, 10), 1, True),
            ("A", second + timedelta(minutes=10), 70.0, date(2025, 3, 10), 1, True)]
    bars = spark.createDataFrame([(*r, "America/New_York") for r in rows],
                                 "symbol string, ts timestamp, volume double, session_date date, session_rank int, is_clean boolean, tz string")
    found = [tuple(r)[2:] for r in rvol_by_time_of_day(bars).orderBy("ts").collect()]
    assert found == [(500.0, 1000.0, 1, 0.5), (300.0, 100.0, 1, 3.0), (70.0, None, 0, None)]
