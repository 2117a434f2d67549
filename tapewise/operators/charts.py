"""Chart data: the bars each profile charts, polyline coordinates and SVG sparklines.

Charts are data, not rendered images: points per bar, then one small SVG per
symbol assembled with string functions and base64-encoded as a data URI.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewise.operators.indicators import with_session_vwap
from tapewise.operators.sessions import symbol_order

CHART_WIDTH = 300
CHART_HEIGHT = 150
MOBILE_TAIL = 40
UP_COLOUR = "#1e9e6a"
DOWN_COLOUR = "#d8434e"
VWAP_COLOUR = "#e0a526"


def chart_window(bars: DataFrame, profiles=("full", "mobile", "basic"), tail: int = MOBILE_TAIL,
                 keys=("symbol",)) -> DataFrame:
    """(profile, symbol, ts, close, vwap) for the bars each profile charts.

    full: the latest session. mobile: the latest session if it has two or more
    bars, else the last ``tail`` bars. basic: every lookback bar, without VWAP.
    Only bars of the latest session carry the session VWAP.
    """
    keys = tuple(keys)
    whole = Window.partitionBy(*keys)
    w = symbol_order(keys)
    marked = (with_session_vwap(bars, keys)
              .withColumn("_latest", F.col("session_date") == F.max("session_date").over(whole))
              .withColumn("_n_latest", F.count_if("_latest").over(whole))
              .withColumn("_from_end", F.count(F.lit(1)).over(whole) - F.row_number().over(w) + 1))
    profile = F.explode(F.array(*[F.lit(p) for p in profiles])).alias("profile")
    rows = marked.select(profile, "*")
    mobile_latest = F.col("_n_latest") >= 2
    keep = ((F.col("profile") == "full") & F.col("_latest")) \
        | ((F.col("profile") == "mobile") & F.when(mobile_latest, F.col("_latest"))
           .otherwise(F.col("_from_end") <= tail)) \
        | (F.col("profile") == "basic")
    vwap = F.when((F.col("profile") != "basic") & F.col("_latest"), F.col("vwap"))
    return rows.filter(keep).select("profile", *keys, "ts", "close", vwap.alias("vwap"))


def _trend(first: Column, last: Column, strict: bool) -> Column:
    return F.when(last > first if strict else last >= first, F.lit("up")).otherwise(F.lit("down"))


def charted_trend(window: DataFrame, strict: bool = False, keys=("symbol",)) -> DataFrame:
    """Trend of charted bars: 'up' when the last close is at least (or, strict, above) the first."""
    out = window.groupBy(*keys).agg(F.min_by("close", "ts").alias("first_close"),
                                    F.max_by("close", "ts").alias("last_close"))
    return out.withColumn("trend", _trend(F.col("first_close"), F.col("last_close"), strict))


def chart_points(window: DataFrame, width: int = CHART_WIDTH, height: int = CHART_HEIGHT,
                 keys=("symbol",)) -> DataFrame:
    """Min-max scale the charted closes (and VWAP, on the close extent, unclamped) to
    (idx, x, y, vwap_y), beside the close. Series with fewer than two bars give no rows."""
    whole = Window.partitionBy(*keys)
    w = Window.partitionBy(*keys).orderBy("ts")
    lo, hi = F.min("close").over(whole), F.max("close").over(whole)
    scaled = (window.withColumn("_n", F.count(F.lit(1)).over(whole))
              .filter(F.col("_n") >= 2)
              .withColumn("idx", (F.row_number().over(w) - 1).cast("int"))
              .withColumn("_lo", lo)
              .withColumn("_range", F.when(hi - lo == 0, F.lit(1.0)).otherwise(hi - lo)))
    x = F.col("idx") / (F.col("_n") - 1) * F.lit(float(width))
    y = F.lit(float(height)) - (F.col("close") - F.col("_lo")) / F.col("_range") * F.lit(float(height))
    vy = F.lit(float(height)) - (F.col("vwap") - F.col("_lo")) / F.col("_range") * F.lit(float(height))
    vwap_y = F.when(F.col("vwap").isNotNull() & (F.col("vwap") != 0), vy)
    return scaled.select(*keys, "idx", x.alias("x"), y.alias("y"), vwap_y.alias("vwap_y"), "close")


def _two_places(c: Column) -> Column:
    return F.call_function("format_number", c, F.lit("0.00"))


def _join_points(points: Column, y_field: str) -> Column:
    return F.array_join(F.transform(points, lambda p: F.concat(_two_places(p["x"]), F.lit(","),
                                                               _two_places(p[y_field]))), " ")


def svg_data_uri(price_points: Column, vwap_points: Column, trend: Column,
                 width: int = CHART_WIDTH, height: int = CHART_HEIGHT) -> Column:
    colour = F.when(trend == "up", F.lit(UP_COLOUR)).otherwise(F.lit(DOWN_COLOUR))
    vwap_line = F.when(vwap_points.isNotNull(), F.concat(
        F.lit(f'<polyline fill="none" stroke="{VWAP_COLOUR}" stroke-width="1" stroke-dasharray="4 3" points="'),
        vwap_points, F.lit('"/>'))).otherwise(F.lit(""))
    svg = F.concat(
        F.lit(f'<svg xmlns="http://www.w3.org/2000/svg" width="{width}" height="{height}" '
              f'viewBox="0 0 {width} {height}">'),
        F.lit('<polyline fill="none" stroke="'), colour, F.lit('" stroke-width="1.5" points="'), price_points,
        F.lit('"/>'), vwap_line, F.lit("</svg>"))
    encoded = F.regexp_replace(F.base64(F.encode(svg, "UTF-8")), r"[\r\n]", "")
    return F.concat(F.lit("data:image/svg+xml;base64,"), encoded)


def sparklines(points: DataFrame, strict: bool = False, keys=("symbol",)) -> DataFrame:
    """Polyline strings in idx order and an SVG data URI per series, coloured by trend (see ``charted_trend``)."""
    ordered = F.array_sort(F.collect_list(F.struct("idx", "x", "y", "vwap_y", "close")))
    lines = points.groupBy(*keys).agg(ordered.alias("_pts"))
    with_vwap = F.filter(F.col("_pts"), lambda p: p["vwap_y"].isNotNull())
    lines = (lines.withColumn("price_points", _join_points(F.col("_pts"), "y"))
             .withColumn("vwap_points", F.when(F.size(with_vwap) > 0, _join_points(with_vwap, "vwap_y"))))
    trend = _trend(F.get("_pts", F.lit(0))["close"], F.element_at("_pts", -1)["close"], strict)
    return lines.select(*keys, "price_points", "vwap_points",
                        svg_data_uri(F.col("price_points"), F.col("vwap_points"), trend).alias("chart_img"))


def shape_points(trades: DataFrame, columns: int = CHART_WIDTH, keys=("symbol", "session_date")) -> DataFrame:
    """The trades that shape a chart's line when it is drawn ``columns`` pixels wide: ``keys``, seq, x, ts and price.

    Of the trades in each column the first, the last, the lowest and the highest stay (of equal prices the
    earliest), each once; the line through them covers the same pixels as one through all trades. Trades
    combine before they are shuffled, so a heavy symbol's chart costs no more than another's.
    """
    span = trades.groupBy(*keys).agg(F.unix_micros(F.min("ts")).alias("_t0"), F.unix_micros(F.max("ts")).alias("_t1"))
    passed = F.unix_micros("ts") - F.col("_t0")
    column = F.when(F.col("_t1") > F.col("_t0"), F.least(F.call_function("div", passed * columns, F.col("_t1") - F.col("_t0")), F.lit(columns - 1))).otherwise(F.lit(0))
    point, back = F.struct("ts", "seq", "price"), F.struct("price", -F.unix_micros("ts"), -F.col("seq"))
    kept = trades.join(span, list(keys)).withColumn("x", column.cast("int")).groupBy(*keys, "x").agg(
        F.array_distinct(F.array(F.min(point), F.max(point), F.min_by(point, F.struct("price", "ts", "seq")), F.max_by(point, back))).alias("_points"))
    return kept.select(*keys, "x", F.explode("_points").alias("_p")).select(*keys, "_p.seq", "x", "_p.ts", "_p.price")
