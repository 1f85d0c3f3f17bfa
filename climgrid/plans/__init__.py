"""End-to-end jobs. Each takes a SparkSession and the folder holding the input
tables, reads what it needs, runs one operator with its standard parameters and
returns the result as a lazy DataFrame. Jobs that store a table write it under
the session's shared checkpoint folder and return the table read back."""
