-- Landed intraday polls with parsed UTC bar times, NaN as NULL and integer volume.
WITH t AS (
    SELECT *, regexp_replace(ts_text, '^\s+|\s+$', '', 'g') AS tt FROM bar_polls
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
SELECT seq, batch_id, ticker, "interval", ts,
       CASE WHEN open::VARCHAR IN ('nan', '-nan') THEN NULL ELSE open END AS open,
       CASE WHEN high::VARCHAR IN ('nan', '-nan') THEN NULL ELSE high END AS high,
       CASE WHEN low::VARCHAR IN ('nan', '-nan') THEN NULL ELSE low END AS low,
       CASE WHEN "close"::VARCHAR IN ('nan', '-nan') THEN NULL ELSE "close" END AS "close",
       CASE WHEN adj_close::VARCHAR IN ('nan', '-nan') THEN NULL ELSE adj_close END AS adj_close,
       CASE WHEN volume::VARCHAR IN ('nan', '-nan') THEN NULL ELSE try_cast(trunc(volume) AS BIGINT) END AS volume
FROM p
WHERE ts IS NOT NULL
