-- Deduplicated bars, nothing filled (NaN counts as missing), averages of the
-- present closes, change lags.
WITH docs AS (
    SELECT _id.oid AS oid, symbol, date AS raw_date, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d,
           Open AS open, High AS high, Low AS low, Close AS close, Volume AS volume
    FROM bar_store
),
firsts AS (
    SELECT * FROM docs WHERE d IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, d ORDER BY oid) = 1
),
bars AS (
    SELECT symbol, d AS date, CASE WHEN isnan(CAST(CAST(open AS VARCHAR) AS DOUBLE)) THEN NULL ELSE open END AS open, CASE WHEN isnan(CAST(CAST(high AS VARCHAR) AS DOUBLE)) THEN NULL ELSE high END AS high, CASE WHEN isnan(CAST(CAST(low AS VARCHAR) AS DOUBLE)) THEN NULL ELSE low END AS low,
           CASE WHEN isnan(CAST(CAST(close AS VARCHAR) AS DOUBLE)) THEN NULL ELSE close END AS close, volume
    FROM firsts
)
SELECT symbol, date, open, high, low, close, volume, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
       avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS "5_day_moving_avg",
           avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS "10_day_moving_avg",
           avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS "20_day_moving_avg",
       CAST(close - lag(close, 1) OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE) AS lag_1,
           CAST(close - lag(close, 2) OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE) AS lag_2,
           CAST(close - lag(close, 3) OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE) AS lag_3,
           CAST(close - lag(close, 5) OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE) AS lag_5,
           CAST(close - lag(close, 7) OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE) AS lag_7,
           CAST(close - lag(close, 14) OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE) AS lag_14
FROM bars
