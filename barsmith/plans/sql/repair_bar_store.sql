-- Stored bars with missing days added and values replaced by the latest valid landed quote.
WITH docs AS (
    SELECT _id.oid AS oid, symbol, date AS raw_date, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d,
           Open AS open, High AS high, Low AS low, Close AS close, Volume AS volume
    FROM bar_store
),
firsts AS (
    SELECT * FROM docs WHERE d IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, d ORDER BY oid) = 1
),
last_days AS (SELECT symbol, max(d) AS last_day FROM firsts GROUP BY symbol),
valid AS (
    SELECT q.symbol, CAST(q.Date AS DATE) AS d, q.Open AS open, q.High AS high, q.Low AS low, q.Close AS close, q.Volume AS volume
    FROM quote_feed q JOIN last_days l ON q.symbol = l.symbol AND CAST(q.Date AS DATE) <= l.last_day
    WHERE q.Open > 0 AND NOT isnan(CAST(CAST(q.Open AS VARCHAR) AS DOUBLE)) AND q.High > 0 AND NOT isnan(CAST(CAST(q.High AS VARCHAR) AS DOUBLE))
      AND q.Low > 0 AND NOT isnan(CAST(CAST(q.Low AS VARCHAR) AS DOUBLE)) AND q.Close > 0 AND NOT isnan(CAST(CAST(q.Close AS VARCHAR) AS DOUBLE))
      AND q.High >= q.Low AND isodow(CAST(q.Date AS DATE)) <= 5
    QUALIFY row_number() OVER (PARTITION BY q.symbol, CAST(q.Date AS DATE) ORDER BY landed_at DESC, fetch_id DESC) = 1
)
SELECT symbol, d AS date, open, high, low, close, volume, 'quote' AS source FROM valid
UNION ALL
SELECT symbol, d, open, high, low, close, volume, 'store' FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM valid v WHERE v.symbol = f.symbol AND v.d = f.d)
