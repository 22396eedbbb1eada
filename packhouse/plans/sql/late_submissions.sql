WITH timed AS (
    SELECT response_id, round_id, sent_at, closes_at, max(sent_at) OVER (
        PARTITION BY round_id ORDER BY response_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS latest_above
    FROM {timed_responses} JOIN form_rounds USING (round_id)
)
SELECT response_id, round_id, sent_at,
    CASE WHEN sent_at > closes_at THEN (epoch_us(sent_at) - epoch_us(closes_at) + 999999) // 1000000 END
        AS seconds_after_close,
    CASE WHEN sent_at < latest_above THEN date_diff('second', sent_at, latest_above) END AS seconds_behind
FROM timed
WHERE sent_at > closes_at OR sent_at < latest_above
