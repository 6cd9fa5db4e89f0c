SELECT * EXCLUDE (source) FROM cohort_activity WHERE source = 'reviews'
