SELECT split, customer_id, unnest([0, 1]) AS label, CAST(sum(greatest(len(ids), 1)) AS BIGINT) AS pairs
FROM links WHERE ids IS NOT NULL GROUP BY split, customer_id
