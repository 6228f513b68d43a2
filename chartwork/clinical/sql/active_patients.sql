SELECT DISTINCT * FROM patient WHERE active
