-- uses: parse_insights
SELECT execution_date,
       count(*) OVER same_date AS replies,
       count(*) FILTER (NOT valid) OVER same_date AS invalid_replies,
       (sum(coalesce(prompt_tokens, 0) + coalesce(completion_tokens, 0)) OVER same_date)::BIGINT AS total_tokens,
       if(valid, p.reply_id, NULL) AS reply_id, if(valid, p.generated_at, NULL) AS generated_at,
       if(valid, p.model, NULL) AS model, anomaly_summary, risk_explanation, operational_insight
FROM parse_insights p
WINDOW same_date AS (PARTITION BY execution_date)
QUALIFY row_number() OVER (PARTITION BY execution_date ORDER BY valid DESC, p.generated_at DESC, p.reply_id DESC) = 1
