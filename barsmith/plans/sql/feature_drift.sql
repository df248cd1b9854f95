-- Monthly distance of each feature after 2023-12-31 from its training distribution.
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
),
complete AS (
    SELECT CASE WHEN date > DATE '2023-12-31' THEN CAST(date_trunc('month', date) AS DATE) END AS month_start, round(CAST("high" AS DOUBLE), 6) AS "high", round(CAST("low" AS DOUBLE), 6) AS "low", round(CAST("open" AS DOUBLE), 6) AS "open", round(CAST("volume" AS DOUBLE), 6) AS "volume", round(CAST("5_day_moving_avg" AS DOUBLE), 6) AS "5_day_moving_avg", round(CAST("10_day_moving_avg" AS DOUBLE), 6) AS "10_day_moving_avg", round(CAST("20_day_moving_avg" AS DOUBLE), 6) AS "20_day_moving_avg", round(CAST("lag_1" AS DOUBLE), 6) AS "lag_1", round(CAST("lag_2" AS DOUBLE), 6) AS "lag_2", round(CAST("lag_3" AS DOUBLE), 6) AS "lag_3", round(CAST("lag_5" AS DOUBLE), 6) AS "lag_5", round(CAST("lag_7" AS DOUBLE), 6) AS "lag_7", round(CAST("lag_14" AS DOUBLE), 6) AS "lag_14"
    FROM features WHERE high IS NOT NULL AND NOT isnan(CAST(CAST(high AS VARCHAR) AS DOUBLE)) AND low IS NOT NULL AND NOT isnan(CAST(CAST(low AS VARCHAR) AS DOUBLE)) AND open IS NOT NULL AND NOT isnan(CAST(CAST(open AS VARCHAR) AS DOUBLE)) AND volume IS NOT NULL AND NOT isnan(CAST(CAST(volume AS VARCHAR) AS DOUBLE)) AND day_of_week IS NOT NULL AND NOT isnan(CAST(CAST(day_of_week AS VARCHAR) AS DOUBLE)) AND month IS NOT NULL AND NOT isnan(CAST(CAST(month AS VARCHAR) AS DOUBLE)) AND "5_day_moving_avg" IS NOT NULL AND NOT isnan(CAST(CAST("5_day_moving_avg" AS VARCHAR) AS DOUBLE)) AND "10_day_moving_avg" IS NOT NULL AND NOT isnan(CAST(CAST("10_day_moving_avg" AS VARCHAR) AS DOUBLE)) AND "20_day_moving_avg" IS NOT NULL AND NOT isnan(CAST(CAST("20_day_moving_avg" AS VARCHAR) AS DOUBLE)) AND lag_1 IS NOT NULL AND NOT isnan(CAST(CAST(lag_1 AS VARCHAR) AS DOUBLE)) AND lag_2 IS NOT NULL AND NOT isnan(CAST(CAST(lag_2 AS VARCHAR) AS DOUBLE)) AND lag_3 IS NOT NULL AND NOT isnan(CAST(CAST(lag_3 AS VARCHAR) AS DOUBLE)) AND lag_5 IS NOT NULL AND NOT isnan(CAST(CAST(lag_5 AS VARCHAR) AS DOUBLE)) AND lag_7 IS NOT NULL AND NOT isnan(CAST(CAST(lag_7 AS VARCHAR) AS DOUBLE)) AND lag_14 IS NOT NULL AND NOT isnan(CAST(CAST(lag_14 AS VARCHAR) AS DOUBLE))
),
long AS (
    SELECT month_start, feature, value FROM complete UNPIVOT (value FOR feature IN ("high", "low", "open", "volume", "5_day_moving_avg", "10_day_moving_avg", "20_day_moving_avg", "lag_1", "lag_2", "lag_3", "lag_5", "lag_7", "lag_14"))
),
months AS (SELECT feature, month_start, count(*) AS n FROM long WHERE month_start IS NOT NULL GROUP BY ALL),
train AS (SELECT feature, count(*) AS n, min(value) AS lowest, max(value) AS highest FROM long WHERE month_start IS NULL GROUP BY feature),
grid AS (
    -- Every value of a feature for every month, with how many train and month rows hold it.
    SELECT m.feature, m.month_start, l.value, count(*) FILTER (l.month_start IS NULL) AS in_train, count(*) FILTER (l.month_start = m.month_start) AS in_month
    FROM months m JOIN long l ON l.feature = m.feature GROUP BY ALL
),
shares AS (
    SELECT feature, month_start, value, in_month, sum(in_train) OVER w AS train_up_to, sum(in_month) OVER w AS month_up_to
    FROM grid WINDOW w AS (PARTITION BY feature, month_start ORDER BY value)
)
SELECT s.feature, s.month_start, m.n, max(abs(train_up_to / t.n - month_up_to / m.n)) AS distance,
       sum(CASE WHEN value < lowest OR value > highest THEN in_month ELSE 0 END) / m.n AS outside
FROM shares s JOIN months m USING (feature, month_start) JOIN train t ON t.feature = s.feature
GROUP BY s.feature, s.month_start, m.n
