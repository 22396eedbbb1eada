WITH placed AS (
    SELECT round_id, nome, response_id, r.cep, row_number() OVER (
        PARTITION BY round_id ORDER BY CASE WHEN layout <> 'window' THEN cep_key END NULLS LAST, response_id
    ) AS place
    FROM {cleaned_responses} AS r
    JOIN {postcode_key} USING (round_id, response_id)
    JOIN form_rounds USING (round_id)
), firsts AS (
    SELECT * FROM placed QUALIFY place = min(place) OVER (PARTITION BY round_id, nome)
)
SELECT round_id, row_number() OVER (PARTITION BY round_id ORDER BY place) AS stop_no, nome, response_id, cep
FROM firsts
