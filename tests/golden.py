"""Hand-made bar series with hand-worked expected snapshot values.

Every bar has open = close, high = close + 1 and low = close - 1; bars start at
14:30 UTC, five minutes apart. The earlier session is 2024-01-02 (volume 100
throughout); the latest is 2024-01-03.
"""

from datetime import datetime, timedelta, timezone

SERIES = {
    # symbol: (earlier closes, latest closes, latest volumes)
    "UP": ([100, 101, 102, 101, 100, 99, 100, 101, 102, 103], [106, 107, 106, 108, 107, 109, 110, 112],
           [300, 200, 100, 200, 100, 300, 400, 600]),
    "DOWN": ([], [50, 51, 50, 49, 50, 49, 46], [100, 100, 100, 100, 100, 100, 400]),
    "EDGE": ([], [20, 21, 22, 21, 20, 21, 23], [100] * 7),
    "SIX": ([], [10, 11, 12, 13, 14, 15], [100] * 6),
    "FIVE": ([], [10, 11, 12, 13, 14], [100] * 5),
    "ZVOL": ([], [10, 11, 12, 11, 10, 11], [0] * 6),
    "FLAT": ([], [10, 10, 10, 10, 10, 10], [0, 0, 100, 100, 100, 100]),
    "ONE": ([30, 31, 32, 33, 34, 35], [40], [200]),
}

# symbol: latest_price, atr, vwap, vwap_dev, ema, ema_dev, rvol, orb_high, orb_low, orb_status
EXPECTED_FULL = {
    "UP": (112.0, 2.3571, 109.0909, 2.67, 105.0034, 6.66, 3.38, 110.0, 105.0, "Above Range (Bullish)"),
    "DOWN": (46.0, 2.2857, 48.3, -4.76, 49.5201, -7.11, 2.8, 52.0, 48.0, "Below Range (Bearish)"),
    "EDGE": (23.0, 2.1429, 21.1429, 8.78, 20.6278, 11.5, 1.0, 23.0, 19.0, "Inside Range (Chop)"),
    "SIX": (15.0, 2.0, 12.5, 20.0, 11.2596, 33.22, 1.0, 16.0, 9.0, "Inside Range (Chop)"),
    "FIVE": (14.0, 2.0, 12.0, 16.67, 10.8659, 28.84, 1.0, 15.0, 9.0, "Building Initial Range"),
    "ZVOL": (11.0, 2.0, 11.0, 0.0, 10.3781, 5.99, 1.0, 13.0, 9.0, "Inside Range (Chop)"),
    "FLAT": (10.0, 2.0, 10.0, 0.0, 10.0, 0.0, 1.5, 11.0, 9.0, "Inside Range (Chop)"),
    "ONE": (40.0, 2.5714, 40.0, 0.0, 32.0921, 24.64, 1.75, 41.0, 39.0, "Building Initial Range"),
}


def golden_rows():
    rows = []
    for symbol, (earlier, latest, volumes) in SERIES.items():
        for day, closes, vols in ((2, earlier, [100] * len(earlier)), (3, latest, volumes)):
            start = datetime(2024, 1, day, 14, 30, tzinfo=timezone.utc)
            for i, (c, v) in enumerate(zip(closes, vols)):
                ts = start + timedelta(minutes=5 * i)
                rows.append((symbol, ts, float(c), float(c + 1), float(c - 1), float(c), float(v)))
    return rows


GOLDEN_SCHEMA = "symbol string, ts timestamp, open double, high double, low double, close double, volume double"
