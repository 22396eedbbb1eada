-- The rounds that have a current download, with that download's headers.
SELECT r.* REPLACE (d.headers AS headers), export_id
FROM form_rounds AS r JOIN {current_downloads} AS d USING (round_id)
