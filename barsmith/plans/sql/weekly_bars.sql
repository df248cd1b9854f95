-- Weekly bars (Monday to Sunday) of the stored days with all four prices.
WITH docs AS (
    SELECT _id.oid AS oid, symbol, date AS raw_date, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d,
           Open AS open, High AS high, Low AS low, Close AS close, Volume AS volume
    FROM bar_store
),
firsts AS (
    SELECT * FROM docs WHERE d IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, d ORDER BY oid) = 1
)
SELECT symbol, CAST(date_trunc('week', d) AS DATE) AS week_start,
       arg_min(open, d) AS open, max(high) AS high, min(low) AS low, arg_max(close, d) AS close,
       CAST(sum(coalesce(volume, 0)) AS BIGINT) AS volume, count(*) AS days
FROM firsts
WHERE open IS NOT NULL AND NOT isnan(CAST(CAST(open AS VARCHAR) AS DOUBLE)) AND high IS NOT NULL AND NOT isnan(CAST(CAST(high AS VARCHAR) AS DOUBLE))
  AND low IS NOT NULL AND NOT isnan(CAST(CAST(low AS VARCHAR) AS DOUBLE)) AND close IS NOT NULL AND NOT isnan(CAST(CAST(close AS VARCHAR) AS DOUBLE))
GROUP BY ALL
