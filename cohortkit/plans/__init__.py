"""Named jobs over a folder of registry tables; each takes (spark, folder)."""
