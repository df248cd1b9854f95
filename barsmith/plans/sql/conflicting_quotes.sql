-- Symbol-days whose landed deliveries disagree on the close.
SELECT symbol, CAST(Date AS DATE) AS date, count(*) AS n_rows,
       count(DISTINCT CASE WHEN NOT isnan(CAST(CAST(Close AS VARCHAR) AS DOUBLE)) THEN Close END) AS n_closes,
       min(CASE WHEN NOT isnan(CAST(CAST(Close AS VARCHAR) AS DOUBLE)) THEN Close END) AS min_close,
       max(CASE WHEN NOT isnan(CAST(CAST(Close AS VARCHAR) AS DOUBLE)) THEN Close END) AS max_close,
       max(landed_at) AS last_landed_at
FROM quote_feed
GROUP BY symbol, CAST(Date AS DATE)
HAVING count(DISTINCT CASE WHEN NOT isnan(CAST(CAST(Close AS VARCHAR) AS DOUBLE)) THEN Close END) >= 2
