SELECT lower(name) AS name,
       coalesce(sum(total) FILTER (births.gender = 'F'), 0)::BIGINT AS f_count,
       coalesce(sum(total) FILTER (births.gender = 'M'), 0)::BIGINT AS m_count,
       (m_count > f_count)::INTEGER AS gender
FROM merge_name_files AS births
WHERE extension = 'txt'
GROUP BY lower(name)
