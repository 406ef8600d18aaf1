"""Jobs: read a folder of operational tables, run operators, write results.

Each job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet
dataset per table (``meal_orders.parquet`` ...), and returns a DataFrame.
Jobs that persist results write them under a fresh folder inside the shared
folder named by ``spark.checkpoint.dir`` (see ``trayline.session``).
"""
