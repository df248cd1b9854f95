-- Landed rows that cannot be a real trading bar, with the first failing reason.
WITH flagged AS (
    SELECT fetch_id, symbol, CAST(Date AS DATE) AS date,
           CASE WHEN Open IS NULL OR isnan(CAST(CAST(Open AS VARCHAR) AS DOUBLE)) OR High IS NULL OR isnan(CAST(CAST(High AS VARCHAR) AS DOUBLE))
                     OR Low IS NULL OR isnan(CAST(CAST(Low AS VARCHAR) AS DOUBLE)) OR Close IS NULL OR isnan(CAST(CAST(Close AS VARCHAR) AS DOUBLE)) THEN 'missing_price'
                WHEN Open <= 0 OR High <= 0 OR Low <= 0 OR Close <= 0 THEN 'non_positive'
                WHEN High < Low THEN 'high_below_low'
                WHEN dayofweek(CAST(Date AS DATE)) IN (0, 6) THEN 'weekend'
           END AS reason
    FROM quote_feed
)
SELECT * FROM flagged WHERE reason IS NOT NULL
