SELECT measure, CAST(bucket AS INTEGER) AS bucket, count(*) AS count, CAST(min(v) AS DOUBLE) AS min_value, CAST(max(v) AS DOUBLE) AS max_value
FROM (
  SELECT measure, v, CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((v - lo) * 20 / (hi - lo)) AS BIGINT) + 1, 20) END AS bucket
  FROM (SELECT measure, v, min(v) OVER (PARTITION BY measure) AS lo, max(v) OVER (PARTITION BY measure) AS hi
        FROM (SELECT 'epsilon' AS measure, epsilon AS v FROM model UNION ALL SELECT 'score', score FROM model)
        WHERE v IS NOT NULL))
GROUP BY measure, bucket
