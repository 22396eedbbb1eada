SELECT * EXCLUDE (layout, export_id) FROM {downloaded_reports} WHERE layout = 'basket'
