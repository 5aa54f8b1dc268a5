-- Profile of stored intraday bars per ticker.
SELECT ticker,
       count(*) AS "rows",
       min(ts) AS first_ts,
       max(ts) AS last_ts,
       count(*) FILTER (WHERE open IS NULL) AS null_open,
       count(*) FILTER (WHERE high IS NULL) AS null_high,
       count(*) FILTER (WHERE low IS NULL) AS null_low,
       count(*) FILTER (WHERE "close" IS NULL) AS null_close,
       count(*) FILTER (WHERE adj_close IS NULL) AS null_adj_close,
       count(*) FILTER (WHERE volume IS NULL) AS null_volume,
       count(*) - count(DISTINCT ts) AS surplus_ts
FROM intraday_bars
GROUP BY ticker
