"""Jobs that clean, score and pack text documents for language-model training.

Each module holds one operator with its own interface and, at its end, the job
`(spark, tables_dir)` that applies it to the tables of a folder.
"""
