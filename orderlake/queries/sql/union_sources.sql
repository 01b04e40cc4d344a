SELECT * EXCLUDE (lane) FROM staged
