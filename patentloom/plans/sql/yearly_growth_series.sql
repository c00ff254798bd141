SELECT * FROM yearly
