SELECT round_id, nome, count(DISTINCT ts) + (count(ts) < count(*))::INTEGER AS qt_dist_ts, count(*) AS n_responses
FROM {cleaned_responses}
GROUP BY ALL
