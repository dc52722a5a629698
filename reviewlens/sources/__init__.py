"""Where data comes from and goes to.

* ``schemas``     -- declared schemas of every table
* ``tables``      -- readers for the stored Parquet tables
* ``files``       -- readers for delivered review CSV and metadata JSON-lines files
* ``csv_records`` -- review CSV records parsed with JVM regular expressions
* ``json_lines``  -- strict and loose-JSON metadata lines
* ``sinks``       -- lossless CSV, JSON documents, Parquet and JDBC writers
"""
