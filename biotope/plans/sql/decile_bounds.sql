SELECT * FROM bounds
