-- Repeated trade deliveries per normalized symbol, as plain SQL over trade_ticks.
WITH per_trade AS (
    SELECT upper(trim(symbol, ' ' || chr(9))) AS symbol, seq, count(*) AS copies
    FROM trade_ticks GROUP BY 1, 2
)
SELECT symbol, sum(copies)::BIGINT AS n_rows, count(*)::BIGINT AS n_trades,
       (sum(copies) - count(*))::BIGINT AS n_repeats, max(copies)::BIGINT AS max_copies
FROM per_trade GROUP BY symbol
