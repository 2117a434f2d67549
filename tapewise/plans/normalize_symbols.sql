-- Canonical watchlist symbols and whether the instrument master knows them, as plain SQL.
SELECT e.entry_id, e.list_id, upper(trim(e.ticker, ' ' || chr(9))) AS symbol,
       EXISTS (SELECT 1 FROM instruments i WHERE i.symbol = upper(trim(e.ticker, ' ' || chr(9)))) AS known
FROM watchlist_entries e
WHERE e.ticker IS NOT NULL AND upper(trim(e.ticker, ' ' || chr(9))) <> ''
