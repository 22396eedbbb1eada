-- Each customer's runs of submissions that are at most 30 minutes apart.
WITH marked AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY round_id, nome ORDER BY sent_at) + INTERVAL 30 MINUTE AS opens
    FROM {timed_responses}
    WHERE nome IS NOT NULL AND sent_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY round_id, nome ORDER BY sent_at) AS session_no FROM marked
)
SELECT round_id, nome, min(sent_at) AS session_start, max(sent_at) AS session_end, count(*) AS n_responses,
    min(response_id) AS first_response_id
FROM numbered
GROUP BY round_id, nome, session_no
