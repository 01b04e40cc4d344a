SELECT * FROM regional_days
