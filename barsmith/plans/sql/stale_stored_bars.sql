-- Stored closes that differ from the latest landed close.
WITH docs AS (
    SELECT _id.oid AS oid, symbol, date AS raw_date, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d,
           Open AS open, High AS high, Low AS low, Close AS close, Volume AS volume
    FROM bar_store
),
firsts AS (
    SELECT * FROM docs WHERE d IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, d ORDER BY oid) = 1
),
latest AS (
    SELECT symbol, CAST(Date AS DATE) AS date, Close, landed_at FROM quote_feed
    QUALIFY row_number() OVER (PARTITION BY symbol, CAST(Date AS DATE) ORDER BY landed_at DESC, fetch_id DESC) = 1
)
SELECT f.symbol, f.d AS date, f.close AS stored_close, l.Close AS landed_close, l.landed_at
FROM firsts f JOIN latest l ON f.symbol = l.symbol AND f.d = l.date
WHERE f.close IS DISTINCT FROM l.Close
