-- Landed intraday polls; a poll without any adjusted close takes it from close.
SELECT seq, batch_id, ticker, "interval", ts_text, open, high, low, "close",
       CASE WHEN bool_or(adj_close IS NOT NULL) OVER (PARTITION BY batch_id) THEN adj_close ELSE "close" END AS adj_close,
       volume
FROM bar_polls
