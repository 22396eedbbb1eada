-- One row per ready basket and product listed in it.
SELECT basket, lower(trim(piece, ' ')) AS content
FROM (
    SELECT basket, unnest(string_split(substr(choice_text, strpos(choice_text, ' - ') + 3), ', ')) AS piece
    FROM basket_options WHERE contains(choice_text, ' - ')
)
WHERE content <> ''
