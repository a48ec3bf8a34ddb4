SELECT CAST(bucket AS INTEGER) AS bucket, count(*) AS freq, CAST(min(score) AS DOUBLE) AS min_value, CAST(max(score) AS DOUBLE) AS max_value
FROM (
  SELECT score, CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((score - lo) * 20 / (hi - lo)) AS BIGINT) + 1, 20) END AS bucket
  FROM (SELECT score, min(score) OVER () AS lo, max(score) OVER () AS hi FROM (
          SELECT c.cell, sum(m.score) AS score
          FROM (SELECT DISTINCT kind, item, cell FROM covs) c JOIN model m USING (kind, item)
          GROUP BY c.cell)))
GROUP BY bucket
