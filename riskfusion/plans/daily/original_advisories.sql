-- Each advisory that is no update once, as first saved, with its type.
-- uses: advisory_archive_ingest
SELECT *, CASE WHEN nombre ILIKE '%attack%' THEN 'Attack'
               WHEN nombre ILIKE '%hijack%' THEN 'Hijack'
               WHEN nombre ILIKE '%suspicious%' THEN 'Suspicious'
               ELSE 'Warning' END AS tipo
FROM advisory_archive_ingest
WHERE NOT es_update
QUALIFY row_number() OVER (PARTITION BY referencia ORDER BY doc_id, line_no) = 1
