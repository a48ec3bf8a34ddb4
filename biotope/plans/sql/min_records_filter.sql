SELECT species, count(*) AS records FROM pts WHERE fossil = 'NO' GROUP BY species HAVING count(*) > 5
