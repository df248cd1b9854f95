-- Latest landed version of every (symbol, day).
SELECT symbol, CAST(Date AS DATE) AS date, Open, High, Low, Close, Volume, fetch_id, landed_at
FROM quote_feed
QUALIFY row_number() OVER (PARTITION BY symbol, CAST(Date AS DATE) ORDER BY landed_at DESC, fetch_id DESC) = 1
