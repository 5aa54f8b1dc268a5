-- Trading days that the daily table still lacks after landed polls and rolled-up intraday bars are added.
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
), rolled AS (
    SELECT ticker,
           (ts AT TIME ZONE 'UTC')::DATE AS date,
           first(open ORDER BY ts, seq) FILTER (WHERE open IS NOT NULL) AS open,
           max(high) AS high,
           min(low) AS low,
           first("close" ORDER BY ts DESC, seq DESC) FILTER (WHERE "close" IS NOT NULL) AS "close",
           first(adj_close ORDER BY ts DESC, seq DESC) FILTER (WHERE adj_close IS NOT NULL) AS adj_close,
           coalesce(sum(volume), 0)::BIGINT AS volume
    FROM intraday_bars
    WHERE "interval" = '60m'
    GROUP BY ALL
), k AS (
    SELECT DISTINCT ticker, date, CASE WHEN contains(ticker, '.') THEN regexp_extract(ticker, '[^.]*$') ELSE '' END AS exchange FROM (
        SELECT ticker, date FROM daily_bars
        UNION ALL SELECT ticker, date FROM landed_daily WHERE date BETWEEN DATE '2025-01-01' - 3650 AND DATE '2025-01-01'
        UNION ALL SELECT ticker, date FROM rolled
    )
), spans AS (
    SELECT exchange, ticker, min(date) AS first, max(date) AS last FROM k GROUP BY ALL
), days AS (
    SELECT exchange, date, row_number() OVER (PARTITION BY exchange ORDER BY date) AS number FROM (
        SELECT k.exchange, k.date, count(*) AS present FROM k GROUP BY ALL
    ) p WHERE 2 * present >= (SELECT count(*) FROM spans s WHERE s.exchange = p.exchange AND p.date BETWEEN s.first AND s.last)
), missing AS (
    SELECT s.ticker, d.date, d.number - row_number() OVER (PARTITION BY s.ticker ORDER BY d.number) AS range
    FROM spans s JOIN days d ON d.exchange = s.exchange AND d.date BETWEEN s.first AND s.last
    WHERE NOT EXISTS (SELECT 1 FROM k WHERE k.ticker = s.ticker AND k.date = d.date)
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, count(*) AS days FROM missing GROUP BY ticker, range
