WITH located AS (
    SELECT response_id, round_id, hub_id, cep, lower(endereco) AS address, lower(bairro) AS district,
        regexp_replace(cep, '[^0-9]', '', 'g') AS digits,
        coalesce(regexp_full_match(replace(cep, '-', ''), '[0-9]{8}'), false) AS valid
    FROM {cleaned_responses} JOIN form_rounds USING (round_id)
), by_address AS (
    SELECT hub_id, address, digits AS address_code FROM located WHERE valid GROUP BY hub_id, address, digits
    QUALIFY row_number() OVER (PARTITION BY hub_id, address ORDER BY count(*) DESC, digits) = 1
), by_district AS (
    SELECT hub_id, district, digits AS district_code FROM located WHERE valid GROUP BY hub_id, district, digits
    QUALIFY row_number() OVER (PARTITION BY hub_id, district ORDER BY count(*) DESC, digits) = 1
)
SELECT response_id, round_id, cep,
    CASE WHEN length(digits) = 8 THEN digits ELSE coalesce(address_code, district_code) END AS proposed,
    CASE WHEN length(digits) = 8 THEN 'digits'
        WHEN address_code IS NOT NULL THEN 'address'
        WHEN district_code IS NOT NULL THEN 'district'
        ELSE 'none' END AS basis
FROM located LEFT JOIN by_address USING (hub_id, address) LEFT JOIN by_district USING (hub_id, district)
WHERE NOT valid
