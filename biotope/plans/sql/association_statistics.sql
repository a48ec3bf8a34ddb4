SELECT kind, item,
  CASE WHEN nj * p * (1 - p) > 0 THEN nj * ((nij + a / 2) / (nj + a) - p) / sqrt(nj * p * (1 - p)) END AS epsilon,
  CASE WHEN ((nij + a / 2) / (ni + a)) / ((nj - nij + a / 2) / (n - ni + a)) > 0
       THEN ln(((nij + a / 2) / (ni + a)) / ((nj - nij + a / 2) / (n - ni + a))) END AS score
FROM (SELECT *, 1.0 / n AS a, (ni + 1.0 / n) / (n + 2.0 / n) AS p FROM counts)
