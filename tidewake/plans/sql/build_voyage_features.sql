SELECT * FROM ({features}) f
