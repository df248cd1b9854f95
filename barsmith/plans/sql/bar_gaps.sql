-- Trading days between a symbol's first and last stored day that are not stored.
WITH days AS (
    SELECT DISTINCT symbol, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d
    FROM bar_store
),
spans AS (SELECT symbol, min(d) AS first_day, max(d) AS last_day FROM days GROUP BY symbol HAVING min(d) IS NOT NULL),
weekdays AS (
    SELECT symbol, CAST(day AS DATE) AS d
    FROM spans, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS t(day)
    WHERE isodow(day) <= 5
)
SELECT symbol, d AS date,
       EXISTS (SELECT 1 FROM quote_feed q WHERE q.symbol = w.symbol AND CAST(q.Date AS DATE) = w.d) AS has_quote
FROM weekdays w
WHERE NOT EXISTS (SELECT 1 FROM days s WHERE s.symbol = w.symbol AND s.d = w.d)
  AND NOT EXISTS (
    SELECT 1 FROM trading_calendar c
    WHERE c.date = w.d AND c.exchange = coalesce((SELECT max(exchange) FROM watchlist l WHERE l.symbol = w.symbol), c.exchange))
