-- The cleaned responses with the time they were sent.
SELECT *,
    CASE WHEN regexp_full_match(ts, '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d') AND ts[7:10] <> '0000'
        THEN try_strptime(ts, '%d/%m/%Y %H:%M:%S') END AS sent_at
FROM {cleaned_responses}
