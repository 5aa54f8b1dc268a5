-- Landed rows that no load can use, with the reasons.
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
), td AS (
    SELECT *, regexp_replace(date_text, '^\s+|\s+$', '', 'g') AS dt FROM daily_polls
), pd AS (
    SELECT *,
        CASE WHEN regexp_full_match(dt, '(\d{4}-\d{2}-\d{2})([ T]\d{2}:\d{2}(:\d{2})?(Z|[+-]\d{2}:\d{2})?)?')
             THEN try_strptime(substr(dt, 1, 10), '%Y-%m-%d')::DATE END AS date
    FROM td
), judged AS (
    SELECT DISTINCT ON (seq) 'intraday' AS source, seq, batch_id, ticker, ts_text AS time_text,
       list_filter([CASE WHEN ts IS NULL THEN 'bad_time' END, CASE WHEN ts > polled_at + INTERVAL 5 MINUTE THEN 'future' END,
                    CASE WHEN coalesce(open::VARCHAR, 'nan') IN ('nan', '-nan') OR coalesce("close"::VARCHAR, 'nan') IN ('nan', '-nan') THEN 'missing_price' END,
                    CASE WHEN ticker IS NULL THEN 'no_ticker' END], lambda x: x IS NOT NULL) AS reasons
    FROM p
    UNION ALL
    SELECT DISTINCT ON (seq) 'daily' AS source, seq, batch_id, ticker, date_text AS time_text,
       list_filter([CASE WHEN date IS NULL THEN 'bad_time' END, NULL,
                    CASE WHEN coalesce(open::VARCHAR, 'nan') IN ('nan', '-nan') OR coalesce("close"::VARCHAR, 'nan') IN ('nan', '-nan') THEN 'missing_price' END,
                    CASE WHEN ticker IS NULL THEN 'no_ticker' END], lambda x: x IS NOT NULL) AS reasons
    FROM pd
)
SELECT * FROM judged WHERE len(reasons) > 0
