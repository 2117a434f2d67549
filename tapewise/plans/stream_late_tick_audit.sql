-- Trades that arrived more than ten minutes behind the newest trade, as plain SQL over trade_ticks. Used to check the Spark job.
WITH once AS (SELECT DISTINCT ON (seq) * FROM trade_ticks),
arrivals AS (
    SELECT recv_ts, max(max(ts)) OVER (ORDER BY recv_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM once GROUP BY recv_ts
),
valid AS (
    SELECT seq, upper(trim(symbol, ' ' || chr(9))) AS symbol, make_timestamptz(epoch_us(ts) - epoch_us(ts) % 300000000) AS bar_ts,
           ts, o.recv_ts, (epoch_us(newest) - epoch_us(ts)) / 1e6 AS behind_s, price, size
    FROM once o JOIN arrivals a ON a.recv_ts = o.recv_ts
    WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0 AND trim(symbol, ' ' || chr(9)) <> ''
)
SELECT * FROM (
    SELECT *, count(*) OVER bar AS bar_ticks, count(*) FILTER (behind_s > 600) OVER bar AS bar_late
    FROM valid WINDOW bar AS (PARTITION BY symbol, bar_ts))
WHERE behind_s > 600
