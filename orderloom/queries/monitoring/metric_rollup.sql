SELECT * FROM $rollups
