-- Every symbol's forecast on 2025-01-04.
WITH RECURSIVE docs AS (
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
latest AS (
    SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1
),
walk(symbol, last_date, volume, step, p) AS (
    SELECT symbol, date, volume, 0, close FROM latest
    UNION ALL
    SELECT w.symbol, w.last_date, w.volume, w.step + 1, w.p * (1.0::DOUBLE + (2.0::DOUBLE * CAST(('0x' || substr(md5('42|' || w.symbol || '|' || strftime(w.last_date, '%Y-%m-%d') || '|' || CAST(w.step + 1 AS VARCHAR)), 1, 8)) AS BIGINT)::DOUBLE / 4294967296.0::DOUBLE - 1.0::DOUBLE) * 0.02::DOUBLE)
    FROM walk w WHERE w.step < 10
),
projected AS (
    SELECT symbol, CAST(step AS INTEGER) AS step, CAST(last_date + step AS DATE) AS date,
           p AS projected_close, volume
    FROM walk WHERE step >= 1
),
listing AS (
    SELECT symbol, strftime(date, '%Y-%m-%d') AS date,
           CAST(format('{:.3f}', projected_close) AS DOUBLE) AS predicted_close
    FROM projected
)
SELECT symbol, date, predicted_close FROM listing WHERE date = '2025-01-04'
