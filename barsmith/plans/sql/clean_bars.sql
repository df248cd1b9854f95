-- Zero-filled daily bars, one per (symbol, date), first stored document wins.
WITH docs AS (
    SELECT _id.oid AS oid, symbol, date AS raw_date, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d,
           Open AS open, High AS high, Low AS low, Close AS close, Volume AS volume
    FROM bar_store
),
firsts AS (
    SELECT * FROM docs WHERE d IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, d ORDER BY oid) = 1
),
clean AS (
    SELECT symbol, d AS date,
           CAST(CASE WHEN open IS NULL OR isnan(CAST(CAST(open AS VARCHAR) AS DOUBLE)) THEN 0 ELSE open END AS DOUBLE) AS open, CAST(CASE WHEN high IS NULL OR isnan(CAST(CAST(high AS VARCHAR) AS DOUBLE)) THEN 0 ELSE high END AS DOUBLE) AS high,
           CAST(CASE WHEN low IS NULL OR isnan(CAST(CAST(low AS VARCHAR) AS DOUBLE)) THEN 0 ELSE low END AS DOUBLE) AS low, CAST(CASE WHEN close IS NULL OR isnan(CAST(CAST(close AS VARCHAR) AS DOUBLE)) THEN 0 ELSE close END AS DOUBLE) AS close,
           CAST(coalesce(volume, 0) AS BIGINT) AS volume
    FROM firsts
)
SELECT * FROM clean
