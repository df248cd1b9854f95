-- Served features with windows restarting after the cutoff, 32-bit values,
-- change lags, incomplete rows dropped.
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
    SELECT symbol, d AS date, CAST(open AS FLOAT) AS open, CAST(high AS FLOAT) AS high,
           CAST(low AS FLOAT) AS low, CAST(close AS FLOAT) AS close, CAST(volume AS FLOAT) AS volume
    FROM firsts WHERE d > DATE '2023-12-31'
),
features AS (
    SELECT symbol, date, open, high, low, close, volume, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
           avg(CAST(close AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS "5_day_moving_avg",
           avg(CAST(close AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS "10_day_moving_avg",
           avg(CAST(close AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS "20_day_moving_avg",
           CAST(close - lag(close, 1) OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE) AS lag_1,
           CAST(close - lag(close, 2) OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE) AS lag_2,
           CAST(close - lag(close, 3) OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE) AS lag_3,
           CAST(close - lag(close, 5) OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE) AS lag_5,
           CAST(close - lag(close, 7) OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE) AS lag_7,
           CAST(close - lag(close, 14) OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE) AS lag_14
    FROM bars
)
SELECT * FROM features WHERE high IS NOT NULL AND NOT isnan(CAST(CAST(high AS VARCHAR) AS DOUBLE)) AND low IS NOT NULL AND NOT isnan(CAST(CAST(low AS VARCHAR) AS DOUBLE)) AND open IS NOT NULL AND NOT isnan(CAST(CAST(open AS VARCHAR) AS DOUBLE)) AND volume IS NOT NULL AND NOT isnan(CAST(CAST(volume AS VARCHAR) AS DOUBLE)) AND day_of_week IS NOT NULL AND NOT isnan(CAST(CAST(day_of_week AS VARCHAR) AS DOUBLE)) AND month IS NOT NULL AND NOT isnan(CAST(CAST(month AS VARCHAR) AS DOUBLE)) AND "5_day_moving_avg" IS NOT NULL AND NOT isnan(CAST(CAST("5_day_moving_avg" AS VARCHAR) AS DOUBLE)) AND "10_day_moving_avg" IS NOT NULL AND NOT isnan(CAST(CAST("10_day_moving_avg" AS VARCHAR) AS DOUBLE)) AND "20_day_moving_avg" IS NOT NULL AND NOT isnan(CAST(CAST("20_day_moving_avg" AS VARCHAR) AS DOUBLE)) AND lag_1 IS NOT NULL AND NOT isnan(CAST(CAST(lag_1 AS VARCHAR) AS DOUBLE)) AND lag_2 IS NOT NULL AND NOT isnan(CAST(CAST(lag_2 AS VARCHAR) AS DOUBLE)) AND lag_3 IS NOT NULL AND NOT isnan(CAST(CAST(lag_3 AS VARCHAR) AS DOUBLE)) AND lag_5 IS NOT NULL AND NOT isnan(CAST(CAST(lag_5 AS VARCHAR) AS DOUBLE)) AND lag_7 IS NOT NULL AND NOT isnan(CAST(CAST(lag_7 AS VARCHAR) AS DOUBLE)) AND lag_14 IS NOT NULL AND NOT isnan(CAST(CAST(lag_14 AS VARCHAR) AS DOUBLE))
