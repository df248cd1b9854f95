-- Fetch runs by outcome and landed quote rows per symbol.
WITH runs AS (
    SELECT symbol, count(*) AS runs,
           count(*) FILTER (WHERE status = 'ok') AS ok_runs,
           count(*) FILTER (WHERE status = 'empty') AS empty_runs,
           count(*) FILTER (WHERE status = 'error') AS error_runs,
           max(as_of) FILTER (WHERE status = 'ok') AS last_ok_as_of
    FROM fetch_runs GROUP BY symbol
),
landed AS (
    SELECT r.symbol, count(*) AS landed_rows, count(DISTINCT CAST(q.Date AS DATE)) AS landed_days
    FROM quote_feed q JOIN fetch_runs r ON q.fetch_id = r.fetch_id GROUP BY r.symbol
)
SELECT runs.symbol, runs, ok_runs, empty_runs, error_runs, last_ok_as_of,
       coalesce(landed_rows, 0) AS landed_rows, coalesce(landed_days, 0) AS landed_days
FROM runs LEFT JOIN landed ON runs.symbol = landed.symbol
