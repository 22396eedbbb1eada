SELECT * FROM {unpivot_responses} WHERE resp IS NOT NULL
