SELECT * FROM features
