-- Every answer with each stage of the quantity rule.
SELECT *,
    contains(lower(produto), 'polpa de fruta') AS is_pulp,
    contains(lower(resp), 'meio') OR contains(lower(resp), 'meia') AS says_half,
    (length(resp) - length(replace(resp, ',', '')) + 1)::INTEGER AS n_choices,
    try_cast(try_cast(regexp_replace(resp, '[^0-9]', '', 'g') AS BIGINT) AS DECIMAL(12, 1)) AS number,
    CASE WHEN produto IS NULL THEN NULL
        WHEN is_pulp THEN n_choices
        WHEN says_half THEN 0.5
        ELSE number END::DECIMAL(12, 1) AS qt,
    (qt::DECIMAL(24, 1) * preco)::DECIMAL(25, 3) AS total
FROM {join_catalog}
