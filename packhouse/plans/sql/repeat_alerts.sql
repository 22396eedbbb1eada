-- The names that submitted at two or more different times in a round.
SELECT round_id, nome, count(DISTINCT ts) + (count(ts) < count(*))::INTEGER AS qt_dist_ts,
    min(response_id) AS first_response_id, max(response_id) AS last_response_id
FROM {cleaned_responses}
WHERE nome IS NOT NULL
GROUP BY round_id, nome
HAVING qt_dist_ts > 1
