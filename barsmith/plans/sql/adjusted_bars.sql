-- Landed bars times the product of all later changes in the ratio of adjusted to plain close, each taken inside one fetch.
WITH valid AS (
    SELECT DISTINCT symbol, fetch_id, landed_at, CAST(Date AS DATE) AS date, Open, High, Low, Close, Volume,
           CASE WHEN Adj_Close > 0 AND NOT isnan(CAST(CAST(Adj_Close AS VARCHAR) AS DOUBLE)) THEN Adj_Close / Close END AS own_ratio
    FROM quote_feed
    WHERE Open > 0 AND High > 0 AND Low > 0 AND Close > 0 AND High >= Low AND isodow(CAST(Date AS DATE)) <= 5
      AND NOT isnan(CAST(CAST(Open AS VARCHAR) AS DOUBLE)) AND NOT isnan(CAST(CAST(High AS VARCHAR) AS DOUBLE))
      AND NOT isnan(CAST(CAST(Low AS VARCHAR) AS DOUBLE)) AND NOT isnan(CAST(CAST(Close AS VARCHAR) AS DOUBLE))
),
ratios AS (
    SELECT *, coalesce(first_value(own_ratio IGNORE NULLS) OVER (PARTITION BY symbol, fetch_id ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 1) AS ratio
    FROM valid
),
bars AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY landed_at DESC, fetch_id DESC) = 1),
followed AS (SELECT *, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS next_date FROM bars),
steps AS (
    SELECT b.symbol, b.date, arg_max(d.ratio / e.ratio, struct_pack(a := d.landed_at, b := d.fetch_id)) AS step
    FROM followed b JOIN ratios d ON d.symbol = b.symbol AND d.date = b.date
    JOIN ratios e ON e.symbol = b.symbol AND e.fetch_id = d.fetch_id AND e.date = b.next_date
    GROUP BY b.symbol, b.date
),
factors AS (
    SELECT f.*, product(coalesce(step, 1)) OVER (PARTITION BY f.symbol ORDER BY f.date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS factor
    FROM followed f LEFT JOIN steps s ON s.symbol = f.symbol AND s.date = f.date
)
SELECT symbol, date, Open * factor AS open, High * factor AS high, Low * factor AS low, Close * factor AS close, Volume AS volume, factor FROM factors
