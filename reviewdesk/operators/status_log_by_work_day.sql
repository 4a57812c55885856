SELECT *, CAST(created_at + INTERVAL 3 HOUR AS DATE) AS day FROM cms_status_arrival
