-- The feature table after landed polls are loaded and missing days are rolled up from intraday bars.
WITH landed_daily AS (
WITH t AS (
    SELECT *, regexp_replace(date_text, '^\s+|\s+$', '', 'g') AS dt FROM (
        SELECT * REPLACE (CASE WHEN bool_or(adj_close IS NOT NULL AND adj_close::VARCHAR NOT IN ('nan', '-nan')) OVER (PARTITION BY batch_id)
                               THEN adj_close ELSE "close" END AS adj_close)
        FROM daily_polls
    )
), p AS (
    SELECT *,
        CASE WHEN regexp_full_match(dt, '(\d{4}-\d{2}-\d{2})([ T]\d{2}:\d{2}(:\d{2})?(Z|[+-]\d{2}:\d{2})?)?')
             THEN try_strptime(substr(dt, 1, 10), '%Y-%m-%d')::DATE END AS date
    FROM t
)
SELECT seq, batch_id, ticker, date,
       CASE WHEN open::VARCHAR IN ('nan', '-nan') THEN NULL ELSE open END AS open,
       CASE WHEN high::VARCHAR IN ('nan', '-nan') THEN NULL ELSE high END AS high,
       CASE WHEN low::VARCHAR IN ('nan', '-nan') THEN NULL ELSE low END AS low,
       CASE WHEN "close"::VARCHAR IN ('nan', '-nan') THEN NULL ELSE "close" END AS "close",
       CASE WHEN adj_close::VARCHAR IN ('nan', '-nan') THEN NULL ELSE adj_close END AS adj_close,
       CASE WHEN volume::VARCHAR IN ('nan', '-nan') THEN NULL ELSE try_cast(trunc(volume) AS BIGINT) END AS volume
FROM p
WHERE date IS NOT NULL AND ticker IS NOT NULL
), landed_intraday AS (
WITH n AS (
    SELECT seq, ticker, "interval", ts_text, open, high, low, "close",
           CASE WHEN bool_or(adj_close IS NOT NULL AND adj_close::VARCHAR NOT IN ('nan', '-nan')) OVER (PARTITION BY batch_id)
                THEN adj_close ELSE "close" END AS adj_close,
           volume
    FROM bar_polls
), t AS (
    SELECT *, regexp_replace(ts_text, '^\s+|\s+$', '', 'g') AS tt FROM n
), p AS (
    SELECT *,
        CASE WHEN regexp_full_match(tt, '(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2})(:\d{2})?(Z|[+-]\d{2}:\d{2})?') THEN
            try_strptime(
                regexp_extract(tt, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2})(:\d{2})?(Z|[+-]\d{2}:\d{2})?$', 1) || ' '
                || regexp_extract(tt, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2})(:\d{2})?(Z|[+-]\d{2}:\d{2})?$', 2)
                || coalesce(nullif(regexp_extract(tt, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2})(:\d{2})?(Z|[+-]\d{2}:\d{2})?$', 3), ''), ':00')
                || CASE WHEN regexp_extract(tt, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2})(:\d{2})?(Z|[+-]\d{2}:\d{2})?$', 4) IN ('', 'Z') THEN '+00:00'
                        ELSE regexp_extract(tt, '^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2})(:\d{2})?(Z|[+-]\d{2}:\d{2})?$', 4) END,
                '%Y-%m-%d %H:%M:%S%z')
        END AS ts
    FROM t
)
SELECT seq, ticker, "interval", ts,
       CASE WHEN open::VARCHAR IN ('nan', '-nan') THEN NULL ELSE open END AS open,
       CASE WHEN high::VARCHAR IN ('nan', '-nan') THEN NULL ELSE high END AS high,
       CASE WHEN low::VARCHAR IN ('nan', '-nan') THEN NULL ELSE low END AS low,
       CASE WHEN "close"::VARCHAR IN ('nan', '-nan') THEN NULL ELSE "close" END AS "close",
       CASE WHEN adj_close::VARCHAR IN ('nan', '-nan') THEN NULL ELSE adj_close END AS adj_close,
       CASE WHEN volume::VARCHAR IN ('nan', '-nan') THEN NULL ELSE try_cast(trunc(volume) AS BIGINT) END AS volume
FROM p
WHERE ts IS NOT NULL AND ticker IS NOT NULL
), loaded_daily AS (
    SELECT ticker, date, open, high, low, "close", adj_close, volume, seq FROM daily_bars
    UNION ALL
    SELECT ticker, date, open, high, low, "close", adj_close, volume, seq FROM (
        SELECT * FROM landed_daily
        WHERE date BETWEEN DATE '2025-01-01' - 3650 AND DATE '2025-01-01'
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY seq) = 1
    ) WHERE (ticker, date) NOT IN (SELECT (ticker, date) FROM daily_bars)
), loaded_intraday AS (
    SELECT ticker, ts, "interval", open, high, low, "close", adj_close, volume, seq FROM intraday_bars
    UNION ALL
    SELECT ticker, ts, "interval", open, high, low, "close", adj_close, volume, seq FROM (
        SELECT * FROM landed_intraday
        WHERE ts BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 600 DAY AND TIMESTAMPTZ '2025-01-01 00:00:00+00'
        QUALIFY row_number() OVER (PARTITION BY ticker, ts, "interval" ORDER BY seq) = 1
    ) WHERE (ticker, ts, "interval") NOT IN (SELECT (ticker, ts, "interval") FROM intraday_bars)
), last_days AS (
    SELECT ticker, max(date) AS last_date FROM loaded_daily GROUP BY ticker
), rolled AS (
    SELECT ticker,
           (ts AT TIME ZONE 'UTC')::DATE AS date,
           first(open ORDER BY ts, seq) FILTER (WHERE open IS NOT NULL) AS open,
           max(high) AS high,
           min(low) AS low,
           first("close" ORDER BY ts DESC, seq DESC) FILTER (WHERE "close" IS NOT NULL) AS "close",
           first(adj_close ORDER BY ts DESC, seq DESC) FILTER (WHERE adj_close IS NOT NULL) AS adj_close,
           coalesce(sum(volume), 0)::BIGINT AS volume
    FROM loaded_intraday LEFT JOIN last_days USING (ticker)
    WHERE "interval" = '60m' AND (last_date IS NULL OR (ts AT TIME ZONE 'UTC')::DATE > last_date)
    GROUP BY ALL
), stored AS (
    SELECT * FROM loaded_daily
    UNION ALL
    SELECT ticker, date, open, high, low, "close", adj_close, volume, 0 FROM rolled
), c AS (
    SELECT ticker, date, open, high, low, "close", coalesce(adj_close, "close") AS adj_close, volume, seq
    FROM stored WHERE date IS NOT NULL AND "close" IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY ticker) >= 100
), f1 AS (
    SELECT *,
        "close" / nullif(lag("close") OVER w, 0) - 1 AS "return",
        CASE WHEN "close" / nullif(lag("close") OVER w, 0) > 0 THEN ln("close" / nullif(lag("close") OVER w, 0)) END AS log_return,
        avg("close") OVER (w ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS sma_7,
        avg("close") OVER (w ROWS BETWEEN 20 PRECEDING AND CURRENT ROW) AS sma_21,
        "close" / nullif(lag("close", 7) OVER w, 0) - 1 AS mom_7,
        lead("close", 1) OVER w / nullif("close", 0) - 1 AS y_day1,
        lead("close", 63) OVER w / nullif("close", 0) - 1 AS y_63
    FROM c
    WINDOW w AS (PARTITION BY ticker ORDER BY date, seq)
), f AS (
    SELECT *,
        CASE WHEN count(log_return) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) >= 7
             THEN stddev_pop(log_return) OVER (w ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) END AS vol_14,
        lag("return", 1) OVER w AS return_lag1,
        lag("return", 2) OVER w AS return_lag2,
        lag("return", 3) OVER w AS return_lag3,
        lag("return", 4) OVER w AS return_lag4,
        lag("return", 5) OVER w AS return_lag5
    FROM f1
    WINDOW w AS (PARTITION BY ticker ORDER BY date, seq)
)
SELECT ticker, date, open, high, low, "close", adj_close, volume, "return", log_return, sma_7, sma_21, mom_7, vol_14 FROM f
