-- Every stored document, typed: lower-case names, strictly parsed dates, nothing removed.
SELECT symbol, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date, Open AS open, High AS high, Low AS low, Close AS close, Volume AS volume
FROM bar_store
