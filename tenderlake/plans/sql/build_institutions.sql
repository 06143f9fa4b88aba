SELECT * FROM institutions
