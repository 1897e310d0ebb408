SELECT * EXCLUDE (period_seconds) FROM $rollups WHERE period_seconds = 300
