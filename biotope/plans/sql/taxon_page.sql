SELECT CAST(row_number() OVER (ORDER BY genus, kingdom, phylum, class_name, order_name, family) AS INTEGER) AS pos,
       genus, family, CAST(count AS INTEGER) AS n
FROM (SELECT kingdom, phylum, class_name, order_name, family, genus, count(*) AS count
      FROM catalog WHERE genus <> '' GROUP BY ALL)
QUALIFY pos <= 10
