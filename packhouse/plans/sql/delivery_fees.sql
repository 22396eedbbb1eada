WITH slips AS (
    SELECT round_id, nome, cep, round(total, 2)::DECIMAL(35, 2) AS goods_total,
        CASE WHEN regexp_full_match(replace(cep, '-', ''), '[0-9]{8}') THEN replace(cep, '-', '')::INTEGER END AS code
    FROM {slip_summaries}
)
SELECT round_id, nome, cep, zone_id, fee, goods_total, (goods_total + fee)::DECIMAL(35, 2) AS amount_due
FROM slips LEFT JOIN delivery_zones ON code BETWEEN cep_from AND cep_to
QUALIFY row_number() OVER (PARTITION BY round_id, nome ORDER BY cep_to::BIGINT - cep_from, zone_id) = 1
