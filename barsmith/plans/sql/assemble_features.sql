-- Complete training rows as the 15 model inputs in order, with close as label.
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
),
features AS (
    SELECT symbol, date, open, high, low, close, volume, CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
           avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS "5_day_moving_avg",
           avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS "10_day_moving_avg",
           avg(close) OVER (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS "20_day_moving_avg",
           CAST(lag(close, 1) OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE) AS lag_1,
           CAST(lag(close, 2) OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE) AS lag_2,
           CAST(lag(close, 3) OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE) AS lag_3,
           CAST(lag(close, 5) OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE) AS lag_5,
           CAST(lag(close, 7) OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE) AS lag_7,
           CAST(lag(close, 14) OVER (PARTITION BY symbol ORDER BY date) AS DOUBLE) AS lag_14
    FROM clean
)
SELECT symbol, date, [CAST(high AS DOUBLE), CAST(low AS DOUBLE), CAST(open AS DOUBLE), CAST(volume AS DOUBLE), CAST(day_of_week AS DOUBLE), CAST(month AS DOUBLE), CAST("5_day_moving_avg" AS DOUBLE), CAST("10_day_moving_avg" AS DOUBLE), CAST("20_day_moving_avg" AS DOUBLE), CAST(lag_1 AS DOUBLE), CAST(lag_2 AS DOUBLE), CAST(lag_3 AS DOUBLE), CAST(lag_5 AS DOUBLE), CAST(lag_7 AS DOUBLE), CAST(lag_14 AS DOUBLE)] AS features, close AS label
FROM features WHERE high IS NOT NULL AND NOT isnan(CAST(CAST(high AS VARCHAR) AS DOUBLE)) AND low IS NOT NULL AND NOT isnan(CAST(CAST(low AS VARCHAR) AS DOUBLE)) AND open IS NOT NULL AND NOT isnan(CAST(CAST(open AS VARCHAR) AS DOUBLE)) AND volume IS NOT NULL AND NOT isnan(CAST(CAST(volume AS VARCHAR) AS DOUBLE)) AND day_of_week IS NOT NULL AND NOT isnan(CAST(CAST(day_of_week AS VARCHAR) AS DOUBLE)) AND month IS NOT NULL AND NOT isnan(CAST(CAST(month AS VARCHAR) AS DOUBLE)) AND "5_day_moving_avg" IS NOT NULL AND NOT isnan(CAST(CAST("5_day_moving_avg" AS VARCHAR) AS DOUBLE)) AND "10_day_moving_avg" IS NOT NULL AND NOT isnan(CAST(CAST("10_day_moving_avg" AS VARCHAR) AS DOUBLE)) AND "20_day_moving_avg" IS NOT NULL AND NOT isnan(CAST(CAST("20_day_moving_avg" AS VARCHAR) AS DOUBLE)) AND lag_1 IS NOT NULL AND NOT isnan(CAST(CAST(lag_1 AS VARCHAR) AS DOUBLE)) AND lag_2 IS NOT NULL AND NOT isnan(CAST(CAST(lag_2 AS VARCHAR) AS DOUBLE)) AND lag_3 IS NOT NULL AND NOT isnan(CAST(CAST(lag_3 AS VARCHAR) AS DOUBLE)) AND lag_5 IS NOT NULL AND NOT isnan(CAST(CAST(lag_5 AS VARCHAR) AS DOUBLE)) AND lag_7 IS NOT NULL AND NOT isnan(CAST(CAST(lag_7 AS VARCHAR) AS DOUBLE)) AND lag_14 IS NOT NULL AND NOT isnan(CAST(CAST(lag_14 AS VARCHAR) AS DOUBLE))
