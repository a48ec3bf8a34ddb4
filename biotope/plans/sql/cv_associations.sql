SELECT * FROM fmodel
