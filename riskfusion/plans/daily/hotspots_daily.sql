-- uses: hotspot_ingest
SELECT acq_date AS fecha, count(*) AS firms_n_hotspots, coalesce(sum(frp), 0) AS firms_frp_total,
       max(frp) AS firms_frp_max
FROM hotspot_ingest
WHERE acq_date IS NOT NULL
GROUP BY fecha
