"""Jobs over the bundled table families; each takes (spark, folder) and returns a DataFrame."""
