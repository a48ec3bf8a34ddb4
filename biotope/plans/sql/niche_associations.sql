SELECT * FROM model
