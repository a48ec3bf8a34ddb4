SELECT * FROM cellrows
