SELECT source_name, count(*) FILTER (interested = 'No') AS "No", count(*) FILTER (interested = 'Yes') AS "Yes"
FROM labelled
GROUP BY source_name
