-- The report records of every round with a current download.
WITH sheets AS {downloaded_rounds}, submissions AS {downloaded_responses}
SELECT records.*, layout, export_id
FROM (
    WITH form_rounds AS (FROM sheets), form_responses AS (FROM submissions)
    FROM {report_records}
) AS records
JOIN sheets USING (round_id)
