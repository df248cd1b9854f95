-- Stored documents that cleaning drops or alters, with the first reason.
WITH docs AS (
    SELECT _id.oid AS oid, symbol, date AS raw_date, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d,
           Open AS open, High AS high, Low AS low, Close AS close, Volume AS volume
    FROM bar_store
),
firsts AS (SELECT symbol, d, min(oid) AS first_oid FROM docs WHERE d IS NOT NULL GROUP BY symbol, d),
flagged AS (
    SELECT docs.oid, docs.symbol, docs.raw_date,
           CASE WHEN docs.d IS NULL THEN 'bad_date'
                WHEN docs.oid <> firsts.first_oid THEN 'duplicate'
                WHEN open IS NULL OR isnan(CAST(CAST(open AS VARCHAR) AS DOUBLE)) OR high IS NULL OR isnan(CAST(CAST(high AS VARCHAR) AS DOUBLE)) OR low IS NULL OR isnan(CAST(CAST(low AS VARCHAR) AS DOUBLE))
                     OR close IS NULL OR isnan(CAST(CAST(close AS VARCHAR) AS DOUBLE)) OR volume IS NULL THEN 'missing_value'
           END AS reason
    FROM docs LEFT JOIN firsts ON docs.symbol = firsts.symbol AND docs.d = firsts.d
)
SELECT oid, symbol, raw_date, reason FROM flagged WHERE reason IS NOT NULL
