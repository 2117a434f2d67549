-- Flagship snapshot from vendor bars, profile full, as plain SQL over the raw tables
-- bar_feed and instruments. Used to check the Spark job.
WITH parsed AS (
    SELECT upper(trim(symbol, ' ' || chr(9))) AS symbol, ts, vendor, ingested_at,
           open AS open_text, high AS high_text, low AS low_text, close AS close_text, volume AS volume_text,
           CASE WHEN regexp_full_match(trim(open, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(open, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS open_v,
           CASE WHEN regexp_full_match(trim(high, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(high, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS high_v,
           CASE WHEN regexp_full_match(trim(low, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(low, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS low_v,
           CASE WHEN regexp_full_match(trim(close, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(close, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS close_v,
           CASE WHEN regexp_full_match(trim(volume, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(trim(volume, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS DOUBLE) END AS volume_v
    FROM bar_feed
),
finite AS (
    SELECT symbol, ts, vendor, ingested_at, open_text, high_text, low_text, close_text, volume_text,
           CASE WHEN isinf(open_v) THEN NULL ELSE open_v END AS open,
           CASE WHEN isinf(high_v) THEN NULL ELSE high_v END AS high,
           CASE WHEN isinf(low_v) THEN NULL ELSE low_v END AS low,
           CASE WHEN isinf(close_v) THEN NULL ELSE close_v END AS close,
           CASE WHEN isinf(volume_v) THEN NULL ELSE volume_v END AS volume
    FROM parsed WHERE symbol <> ''
),
kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY ingested_at DESC, (vendor = 'primary') DESC,
               volume DESC NULLS LAST, open_text DESC NULLS LAST, high_text DESC NULLS LAST, low_text DESC NULLS LAST,
               close_text DESC NULLS LAST, volume_text DESC NULLS LAST, vendor DESC) AS rn
        FROM finite) WHERE rn = 1
),
dated AS (
    SELECT k.symbol, k.ts, k.open, k.high, k.low, k.close, k.volume,
           CAST(timezone(coalesce(i.tz, 'UTC'), k.ts) AS DATE) AS session_date
    FROM kept k LEFT JOIN instruments i ON i.symbol = k.symbol
),
lookback AS (
    SELECT * FROM (
        SELECT *, dense_rank() OVER (PARTITION BY symbol ORDER BY session_date DESC) AS session_rank
        FROM dated) WHERE session_rank <= 5
),
counts AS (
    SELECT symbol, count(*) AS n_raw,
           count(*) FILTER (WHERE close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND volume IS NOT NULL) AS n_clean
    FROM lookback GROUP BY symbol
),
clean AS (
    SELECT l.*,
           lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev_close,
           row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS rn_end,
           row_number() OVER (PARTITION BY symbol, session_date ORDER BY ts) AS rn_session,
           max(session_date) OVER (PARTITION BY symbol) AS last_session
    FROM lookback l
    WHERE close IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND volume IS NOT NULL
),
ranged AS (
    SELECT *, CASE WHEN prev_close IS NULL THEN high - low
                   ELSE greatest(high - low, abs(high - prev_close), abs(low - prev_close)) END AS true_range
    FROM clean
),
agg AS (
    SELECT symbol,
           arg_max(close, ts) AS last_close,
           arg_max(volume, ts) AS last_volume,
           avg(true_range) FILTER (WHERE rn_end <= 14) AS atr_raw,
           sum((high + low + close) / 3 * volume) FILTER (WHERE session_date = last_session) AS pv,
           sum(volume) FILTER (WHERE session_date = last_session) AS v,
           count(*) FILTER (WHERE session_date = last_session) AS n_latest,
           max(high) FILTER (WHERE session_date = last_session AND rn_session <= 6) AS orb_high_raw,
           min(low) FILTER (WHERE session_date = last_session AND rn_session <= 6) AS orb_low_raw,
           avg(volume) AS avg_volume,
           list_reduce(list(close ORDER BY ts), lambda acc, x: x * (CAST(2 AS DOUBLE) / 21) + acc * (1 - CAST(2 AS DOUBLE) / 21)) AS ema_raw
    FROM ranged GROUP BY symbol
),
rounded AS (
    SELECT a.symbol, a.n_latest,
           CAST(printf('%.4f', last_close) AS DOUBLE) + 0.0 AS latest_price,
           CAST(printf('%.4f', atr_raw) AS DOUBLE) + 0.0 AS atr,
           CASE WHEN v > 0 THEN CAST(printf('%.4f', pv / v) AS DOUBLE) + 0.0 END AS vwap_r,
           CAST(printf('%.4f', ema_raw) AS DOUBLE) + 0.0 AS ema,
           CASE WHEN avg_volume > 0 THEN CAST(printf('%.2f', trunc(last_volume) / avg_volume) AS DOUBLE) + 0.0 ELSE 1.0 END AS rvol,
           CAST(printf('%.4f', orb_high_raw) AS DOUBLE) + 0.0 AS orb_high,
           CAST(printf('%.4f', orb_low_raw) AS DOUBLE) + 0.0 AS orb_low
    FROM agg a JOIN counts c ON c.symbol = a.symbol
    WHERE c.n_raw >= 5 AND c.n_clean >= 2
)
SELECT symbol, latest_price, rvol, atr,
       coalesce(vwap_r, latest_price) AS vwap,
       CASE WHEN vwap_r IS NULL THEN 0.0
            WHEN vwap_r = 0 THEN NULL
            ELSE CAST(printf('%.2f', (latest_price - vwap_r) / vwap_r * 100) AS DOUBLE) + 0.0 END AS vwap_dev,
       ema,
       CASE WHEN ema = 0 THEN NULL ELSE CAST(printf('%.2f', (latest_price - ema) / ema * 100) AS DOUBLE) + 0.0 END AS ema_dev,
       orb_high, orb_low,
       CASE WHEN n_latest < 6 THEN 'Building Initial Range'
            WHEN latest_price > orb_high THEN 'Above Range (Bullish)'
            WHEN latest_price < orb_low THEN 'Below Range (Bearish)'
            ELSE 'Inside Range (Chop)' END AS orb_status
FROM rounded
