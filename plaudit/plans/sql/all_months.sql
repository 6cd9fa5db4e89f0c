SELECT last_day(unnest(generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH))) AS month_end
FROM calendar
