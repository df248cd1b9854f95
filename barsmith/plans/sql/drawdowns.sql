-- Every unbroken run of closes below the highest one so far, compared as 32-bit floats.
WITH docs AS (
    SELECT _id.oid AS oid, symbol, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date, Close AS close
    FROM bar_store
),
firsts AS (
    SELECT symbol, date, close FROM docs WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY oid) = 1
),
closes AS (SELECT * FROM firsts WHERE close > 0 AND close < CAST('inf' AS DOUBLE) AND NOT isnan(CAST(CAST(close AS VARCHAR) AS DOUBLE))),
marked AS (
    SELECT *, CAST(close AS FLOAT) AS price, CAST(close AS FLOAT) < max(CAST(close AS FLOAT)) OVER w AS fallen, lead(date) OVER w AS next_date
    FROM closes WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
grouped AS (SELECT *, count(*) FILTER (NOT fallen) OVER (PARTITION BY symbol ORDER BY date) AS peak FROM marked),
falls AS (
    SELECT symbol, min(date) AS peak_date, arg_min(close, date) AS peak_close,
           arg_min(struct_pack(date := date, close := close), struct_pack(price := price, date := date)) FILTER (fallen) AS low,
           count(*) FILTER (fallen) AS days, max(date) AS last_date
    FROM grouped GROUP BY symbol, peak
)
SELECT f.symbol, peak_date, peak_close, low.date AS low_date, low.close AS low_close, low.close / peak_close - 1 AS depth, days, next_date AS recovery_date
FROM falls f JOIN marked m ON m.symbol IS NOT DISTINCT FROM f.symbol AND m.date = f.last_date
WHERE days > 0
