-- Stored bars whose first row differs from the vendor's last delivery, after loading what landed.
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
), last_intraday AS (
    SELECT * FROM landed_intraday WHERE ts BETWEEN TIMESTAMPTZ '2025-01-01 00:00:00+00' - INTERVAL 600 DAY AND TIMESTAMPTZ '2025-01-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY ticker, ts, "interval" ORDER BY seq DESC) = 1
), first_intraday AS (
    SELECT * FROM loaded_intraday QUALIFY row_number() OVER (PARTITION BY ticker, ts, "interval" ORDER BY seq) = 1
), last_daily AS (
    SELECT * FROM landed_daily WHERE date BETWEEN DATE '2025-01-01' - 3650 AND DATE '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY seq DESC) = 1
), first_daily AS (
    SELECT * FROM loaded_daily QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY seq) = 1
), pairs AS (
    SELECT 'intraday' AS bars, s.ticker, s.ts, s."interval",
           {o:s.open, h:s.high, l:s.low, c:s."close", v:s.volume} AS s, {o:d.open, h:d.high, l:d.low, c:d."close", v:d.volume} AS d
    FROM first_intraday s JOIN last_intraday d ON s.ticker = d.ticker AND s.ts = d.ts AND s."interval" = d."interval"
    UNION ALL
    SELECT 'daily', s.ticker, s.date::TIMESTAMP AT TIME ZONE 'UTC', '1d',
           {o:s.open, h:s.high, l:s.low, c:s."close", v:s.volume}, {o:d.open, h:d.high, l:d.low, c:d."close", v:d.volume}
    FROM first_daily s JOIN last_daily d ON s.ticker = d.ticker AND s.date = d.date
)
SELECT bars, ticker, ts, "interval", coalesce(d.o, s.o) AS open, coalesce(d.h, s.h) AS high, coalesce(d.l, s.l) AS low,
       coalesce(d.c, s.c) AS "close", coalesce(d.v, s.v) AS volume, s.c AS stored_close, s.v AS stored_volume
FROM pairs
WHERE coalesce(d.o, s.o) IS DISTINCT FROM s.o OR coalesce(d.h, s.h) IS DISTINCT FROM s.h OR coalesce(d.l, s.l) IS DISTINCT FROM s.l
   OR coalesce(d.c, s.c) IS DISTINCT FROM s.c OR coalesce(d.v, s.v) IS DISTINCT FROM s.v
