SELECT DISTINCT species, genus,
       CAST(json_object('kingdom', kingdom, 'phylum', phylum, 'class_name', class_name,
                        'order_name', order_name, 'family', family) AS VARCHAR) AS lineage
FROM catalog
