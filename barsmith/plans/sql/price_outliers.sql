-- Closes over five robust standard deviations from the median of the five rows before and after them.
WITH docs AS (
    SELECT _id.oid AS oid, symbol, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date, Close AS close
    FROM bar_store
),
firsts AS (
    SELECT symbol, date, close FROM docs WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY oid) = 1
),
closes AS (SELECT * FROM firsts WHERE close > 0 AND close < CAST('inf' AS DOUBLE) AND NOT isnan(CAST(CAST(close AS VARCHAR) AS DOUBLE))),
rounded AS (SELECT symbol, date, CAST(CAST(close AS FLOAT) AS DOUBLE) AS close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS place FROM closes),
near AS (
    SELECT a.symbol, a.date, a.close, median(b.close) AS expected, list(b.close) AS neighbours
    FROM rounded a JOIN rounded b ON a.symbol = b.symbol AND b.place BETWEEN a.place - 5 AND a.place + 5 AND a.place <> b.place
    GROUP BY ALL HAVING count(*) >= 5
),
judged AS (SELECT symbol, date, close, expected, list_median(list_transform(neighbours, lambda x: abs(x - expected))) AS spread FROM near)
SELECT * FROM judged WHERE abs(close - expected) > 5 * 1.4826 * spread
