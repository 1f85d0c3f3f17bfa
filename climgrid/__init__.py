"""climgrid: Spark jobs for gridded monthly climate data and award-spend records.

The package is organised by role:

* ``functions`` - column expressions (longitude wrapping, unit conversion, name
  normalisation, amount parsing, contour bands, ...).
* ``operators`` - DataFrame -> DataFrame transformations (resolving landed rows,
  anomaly maps, means, subsets, reshaping, award totals, EOF analysis, ...).
* ``sources`` - readers and writers (Parquet lake, CSV, JDBC, NetCDF files).
* ``streaming`` - restartable incremental refresh of the monthly tables.
* ``plans`` - end-to-end jobs that read a folder of tables and run an operator
  with its standard parameters.
"""

__version__ = "0.1.0"
