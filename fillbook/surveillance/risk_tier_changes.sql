-- uses: clean_risk_events
WITH counted AS (
    SELECT DISTINCT user_id, event_occurred_at AS changed_at, count(*) OVER so_far AS events_so_far,
           count(*) FILTER (severity = 'high') OVER so_far AS high,
           count(*) FILTER (severity = 'medium') OVER so_far AS medium,
           count(*) FILTER (severity = 'low') OVER so_far AS low,
           count(*) FILTER (event_type = 'compliance_flag') OVER so_far AS flags
    FROM clean_risk_events SEMI JOIN raw_users USING (user_id)
    WHERE event_occurred_at IS NOT NULL
    WINDOW so_far AS (PARTITION BY user_id ORDER BY event_occurred_at)
), graded AS (
    SELECT *, CASE WHEN high >= 3 OR flags >= 2 THEN 'critical' WHEN high >= 1 THEN 'elevated'
                   WHEN medium >= 3 THEN 'moderate' ELSE 'low' END AS risk_tier
    FROM counted
)
SELECT user_id, changed_at, lag(risk_tier) OVER (PARTITION BY user_id ORDER BY changed_at) AS previous_tier, risk_tier,
       least(25 * high + 10 * medium + 3 * low + 20 * flags, 100) AS risk_score, events_so_far
FROM graded
QUALIFY previous_tier IS DISTINCT FROM risk_tier
