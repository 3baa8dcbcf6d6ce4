-- uses: clean_trades, clean_transactions, clean_risk_events
WITH dated(feed, day) AS (
    SELECT 'trades', traded_at::DATE FROM clean_trades
    UNION ALL SELECT 'transactions', transacted_at::DATE FROM clean_transactions
    UNION ALL SELECT 'risk_events', event_occurred_at::DATE FROM clean_risk_events
), counted AS (
    SELECT feed, day, count(*) AS row_count FROM dated WHERE day IS NOT NULL GROUP BY ALL
), run_starts AS (
    SELECT DISTINCT day AS start FROM counted c WHERE NOT EXISTS (FROM counted e WHERE c.day - e.day BETWEEN 1 AND 366)
), span AS (
    SELECT start, max(day) AS stop FROM counted ASOF JOIN run_starts ON day >= start
    GROUP BY start ORDER BY sum(row_count) DESC, start DESC LIMIT 1
), calendar AS (
    SELECT feed, day, row_count, count(row_count) OVER (PARTITION BY feed ORDER BY day) AS stretch,
           (SELECT if(count(*) >= 4, list_avg(list(e.row_count ORDER BY e.day DESC)[:4]), NULL) FROM counted e
            WHERE e.feed = t.feed AND e.day < d.day AND (d.day - e.day) % 7 = 0) AS usual
    FROM (SELECT unnest(generate_series(start, stop, INTERVAL 1 DAY))::DATE AS day FROM span) d
    CROSS JOIN unnest(['trades', 'transactions', 'risk_events']) t(feed)
    LEFT JOIN counted USING (feed, day)
), stretches AS (
    SELECT feed, min(day) AS day, max(day) AS last_day, coalesce(row_count, 0) AS row_count, max(usual) AS usual_count
    FROM calendar GROUP BY feed, stretch, calendar.row_count
)
SELECT *, CASE WHEN usual_count IS NULL THEN 'no_baseline' WHEN row_count = 0 THEN 'missing'
               WHEN row_count < usual_count / 2 THEN 'low' WHEN row_count > usual_count * 2 THEN 'high'
               ELSE 'normal' END AS status
FROM stretches
UNION ALL SELECT feed, day, day, row_count, NULL, 'stray' FROM counted, span WHERE day NOT BETWEEN start AND stop
