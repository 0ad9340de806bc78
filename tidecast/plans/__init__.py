"""Jobs over a folder of shop tables: each takes (spark, folder) and returns a DataFrame."""
