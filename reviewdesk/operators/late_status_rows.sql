WITH known AS (SELECT * FROM cms_status_arrival WHERE created_at IS NOT NULL AND received_at IS NOT NULL),
seen AS (
  SELECT received_at, max(max(created_at)) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
  FROM known GROUP BY received_at)
SELECT known.*, epoch_us(received_at - created_at) / 1e6 AS delay_seconds, epoch_us(seen.latest - created_at) / 1e6 AS behind_seconds
FROM known JOIN seen USING (received_at)
WHERE received_at - created_at > INTERVAL 1 HOUR
