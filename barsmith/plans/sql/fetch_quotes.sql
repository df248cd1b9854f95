-- Landed quote rows the fetch plan asks for, up to 2024-12-31.
WITH marks AS (
    SELECT symbol, max(CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS last_date FROM bar_store
    WHERE CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END IS NOT NULL GROUP BY symbol
),
active AS (SELECT DISTINCT symbol FROM watchlist WHERE active),
plan AS (
    SELECT a.symbol, m.last_date, CAST(m.last_date + 1 AS DATE) AS start_date
    FROM active a LEFT JOIN marks m ON a.symbol = m.symbol
    WHERE m.last_date IS NULL OR m.last_date + 1 <= DATE '2024-12-31'
),
fetched AS (
    SELECT q.fetch_id, q.symbol, CAST(q.Date AS DATE) AS date, q.Open, q.High, q.Low, q.Close, q.Volume, q.landed_at
    FROM quote_feed q JOIN plan p ON q.symbol = p.symbol
    WHERE (p.start_date IS NULL OR CAST(q.Date AS DATE) >= p.start_date) AND CAST(q.Date AS DATE) <= DATE '2024-12-31'
),
appended AS (
    SELECT symbol, strftime(date, '%Y-%m-%d') AS date, Open, High, Low, Close, Volume FROM fetched
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY landed_at DESC, fetch_id DESC) = 1
)
SELECT * FROM fetched
