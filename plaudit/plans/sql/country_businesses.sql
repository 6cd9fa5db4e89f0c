SELECT listed.*, count(*) FILTER (source = 'reviews') AS review_count, count(*) FILTER (source = 'tips') AS tip_count
FROM business_countries AS listed LEFT JOIN all_posts USING (business_id)
GROUP BY ALL
