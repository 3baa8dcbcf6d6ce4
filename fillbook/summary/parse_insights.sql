-- DuckDB's parser also admits trailing commas and NaN, so those are looked for outside the strings.
WITH objects AS (
    SELECT reply_id, reply_text
    FROM insight_replies
    WHERE json_valid(reply_text) AND regexp_matches(reply_text, '^\s*\{')
      AND NOT regexp_matches(regexp_replace(reply_text, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf')
), members AS (
    SELECT reply_id, member.key, arg_max(member.type, member.id) AS kind, arg_max(member.value ->> '$', member.id) AS text
    FROM objects, json_each(try_cast(reply_text AS JSON)) member
    WHERE member.key IN ('anomaly_summary', 'risk_explanation', 'operational_insight')
    GROUP BY ALL
), usable AS (
    SELECT reply_id,
           coalesce(max(text) FILTER (key = 'anomaly_summary'), '—') AS anomaly_summary,
           coalesce(max(text) FILTER (key = 'risk_explanation'), '—') AS risk_explanation,
           coalesce(max(text) FILTER (key = 'operational_insight'), '—') AS operational_insight
    FROM objects LEFT JOIN members USING (reply_id)
    GROUP BY reply_id
    HAVING count(*) FILTER (kind <> 'VARCHAR') = 0
)
SELECT reply_id, anomaly_summary, risk_explanation, operational_insight, model, generated_at, execution_date,
       prompt_tokens, completion_tokens, usable.reply_id IS NOT NULL AS valid
FROM insight_replies LEFT JOIN usable USING (reply_id)
