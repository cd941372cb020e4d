-- Provider ids differing only by case or surrounding white space.
SELECT normalized_id, list_sort(list(provider_id)) AS variants, count(*) AS variant_count
FROM (SELECT DISTINCT upper(regexp_replace(provider_id, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g')) AS normalized_id,
             provider_id FROM dim_providers)
GROUP BY normalized_id HAVING count(*) >= 2
