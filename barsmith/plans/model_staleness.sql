-- Age of the newest applicable model per ticker and horizon, as of 2025-01-01 00:00 UTC.
WITH t AS (SELECT DISTINCT ticker FROM daily_bars),
     th AS (SELECT ticker, horizon FROM t, (VALUES ('short'), ('long')) h(horizon)),
     m AS (
        SELECT th.ticker, th.horizon,
            (SELECT max(trained_at) FROM model_runs r WHERE r.horizon = th.horizon AND (r.ticker = th.ticker OR r.ticker IS NULL)) AS trained_at
        FROM th
     ),
     a AS (SELECT *, floor(epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00' - trained_at) / 86400000000)::INT AS age_days FROM m)
SELECT ticker, horizon, trained_at, age_days, age_days > 7 AS stale, trained_at IS NULL AS missing FROM a
