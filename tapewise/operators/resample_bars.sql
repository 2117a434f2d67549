-- Five-minute OHLCV bars per symbol from trade_ticks, as plain SQL. Used to check the Spark job.
WITH valid AS (
    SELECT seq, upper(trim(symbol, ' ' || chr(9))) AS symbol, ts, price, size
    FROM trade_ticks
    WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0
),
distinct_trades AS (
    SELECT DISTINCT ON (seq) * FROM valid WHERE symbol <> ''
),
bucketed AS (
    SELECT *, make_timestamptz(epoch_us(ts) - (epoch_us(ts) % 300000000)) AS bar_ts FROM distinct_trades
)
SELECT symbol, bar_ts AS ts,
       arg_min(price, (ts, seq)) AS open,
       max(price) AS high,
       min(price) AS low,
       arg_max(price, (ts, seq)) AS close,
       sum(coalesce(size, 0.0)) AS volume,
       count(*) AS n_ticks
FROM bucketed
GROUP BY symbol, bar_ts
