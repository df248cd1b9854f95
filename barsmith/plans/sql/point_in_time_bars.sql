-- Versions of each symbol's bar of a day: one starts whenever a landed quote differs from the one before it.
WITH landed AS (
    SELECT symbol, CAST(Date AS DATE) AS date, landed_at, struct_pack(open := Open, high := High, low := Low, close := Close, volume := Volume) AS bar
    FROM quote_feed
    QUALIFY row_number() OVER (PARTITION BY symbol, CAST(Date AS DATE), landed_at ORDER BY fetch_id DESC) = 1
),
compared AS (SELECT *, lag(bar) OVER (PARTITION BY symbol, date ORDER BY landed_at) AS before FROM landed),
starts AS (SELECT * FROM compared WHERE before IS NULL OR bar IS DISTINCT FROM before)
SELECT symbol, date, landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY symbol, date ORDER BY landed_at) AS valid_to,
       bar.open AS open, bar.high AS high, bar.low AS low, bar.close AS close, bar.volume AS volume
FROM starts
