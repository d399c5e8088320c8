SELECT file_name, count(*) AS lines, count(*) FILTER (status = 'skipped') AS skipped,
       count(*) FILTER (status = 'accepted') AS accepted, count(*) FILTER (status = 'rejected') AS rejected,
       min(time_date) AS first_time, max(time_date) AS last_time, coalesce(sum(price), 0) AS revenue
FROM feed GROUP BY file_name
