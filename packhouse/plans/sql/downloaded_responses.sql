-- The rows of the current downloads in the shape of loaded responses.
SELECT row_no AS response_id, * EXCLUDE (export_id, row_no)
FROM {bind_identity} SEMI JOIN {current_downloads} USING (export_id)
