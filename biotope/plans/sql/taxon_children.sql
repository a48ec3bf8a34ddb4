SELECT DISTINCT 'family' AS value, family AS label FROM bocc WHERE kingdom = 'Plantae' AND family <> ''
