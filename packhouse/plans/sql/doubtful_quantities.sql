WITH considered AS (SELECT * FROM {read_answers} WHERE qt IS NOT NULL AND NOT is_pulp),
medians AS (SELECT produto, medida, quantile_cont(qt::DECIMAL(13, 2), 0.5) AS median_qt FROM considered GROUP BY ALL)
SELECT response_id, item_no, round_id, resp, qt, total, median_qt,
    CASE WHEN says_half AND regexp_matches(resp, '[0-9]') THEN 'half_with_digits'
        WHEN len(regexp_extract_all(resp, '[0-9]+')) > 1 THEN 'joined_digits'
        WHEN regexp_matches(resp, '-[0-9]') THEN 'negative'
        WHEN qt > 10 * greatest(median_qt, 1)::DECIMAL(20, 2) THEN 'outlier' END AS reason
FROM considered JOIN medians USING (produto, medida)
WHERE reason IS NOT NULL
