SELECT * FROM gender_counts_daily
