"""Jobs: each reads the captured tables below a root folder and returns the
DataFrame of one report or dataset.  Every job takes ``(spark, root)``."""
