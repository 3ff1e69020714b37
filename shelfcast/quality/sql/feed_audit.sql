WITH expected AS (
    SELECT DISTINCT drop_id, unnest([
        'catalogue_produits.csv', 'historique_ventes.csv', 'tendances_externes.json',
        'clickstream.json'
    ]) AS file_name
    FROM landing_files
)
SELECT drop_id, file_name, coalesce(strlen(file_text), 0) AS size_bytes,
    size_bytes > 0 AS present, bool_and(size_bytes > 0) OVER (PARTITION BY drop_id) AS drop_ready
FROM expected LEFT JOIN landing_files USING (drop_id, file_name)
