-- Closed days of the streamed 60m bars: a ticker-day is emitted when its next
-- midnight is at or before the greatest bar time seen minus one hour.
WITH parsed AS (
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
), firsts AS (
    SELECT * FROM parsed
    QUALIFY row_number() OVER (PARTITION BY ticker, ts, "interval" ORDER BY seq) = 1
), stored AS (
    SELECT * FROM firsts f
    WHERE "interval" = '60m' AND NOT EXISTS (
        SELECT 1 FROM intraday_bars s WHERE s.ticker = f.ticker AND s.ts = f.ts AND s."interval" = f."interval"
    )
), w AS (
    SELECT max(ts) - INTERVAL 1 HOUR AS watermark FROM stored
)
SELECT ticker,
       (ts AT TIME ZONE 'UTC')::DATE AS date,
       first(open ORDER BY ts, seq) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high,
       min(low) AS low,
       first("close" ORDER BY ts DESC, seq DESC) FILTER (WHERE "close" IS NOT NULL) AS "close",
       first(adj_close ORDER BY ts DESC, seq DESC) FILTER (WHERE adj_close IS NOT NULL) AS adj_close,
       coalesce(sum(volume), 0)::BIGINT AS volume
FROM stored, w
WHERE (((ts AT TIME ZONE 'UTC')::DATE + INTERVAL 1 DAY) AT TIME ZONE 'UTC') <= w.watermark
GROUP BY ALL
