WITH settled AS (
  SELECT question_uuid, min(created_at) AS settled_at
  FROM cms_question_status WHERE status IN ('answered', 'failed', 'canceled') AND created_at IS NOT NULL GROUP BY 1),
waits AS (
  SELECT q.user_type_external, s.settled_at IS NOT NULL AS done,
         greatest(0, CAST(floor((epoch_us(coalesce(s.settled_at, (SELECT max(created_at) FROM cms_question_status))) - epoch_us(q.created_at)) / 60000000) AS BIGINT)) AS minutes
  FROM cms_question AS q LEFT JOIN settled AS s ON s.question_uuid = q.uuid
  WHERE q.created_at IS NOT NULL),
counts AS (
  SELECT user_type_external, minutes, count(*) FILTER (WHERE done) AS settled,
         CAST(sum(count(*)) OVER (PARTITION BY user_type_external ORDER BY minutes DESC) AS BIGINT) AS at_risk
  FROM waits GROUP BY 1, 2)
SELECT user_type_external, minutes, at_risk, settled,
       product(1 - settled / at_risk) OVER (PARTITION BY user_type_external ORDER BY minutes) AS share_waiting
FROM counts WHERE settled > 0
