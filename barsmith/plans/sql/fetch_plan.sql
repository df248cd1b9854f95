-- First day to request per active watched symbol.
WITH marks AS (
    SELECT symbol, max(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS last_date FROM bar_store
    WHERE CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END IS NOT NULL GROUP BY symbol
),
active AS (SELECT DISTINCT symbol FROM watchlist WHERE active),
plan AS (
    SELECT a.symbol, m.last_date, CAST(m.last_date + 1 AS DATE) AS start_date
    FROM active a LEFT JOIN marks m ON a.symbol = m.symbol
    WHERE m.last_date IS NULL OR m.last_date + 1 <= DATE '2024-12-31'
)
SELECT symbol, last_date, start_date FROM plan
