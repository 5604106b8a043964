"""A dimensional warehouse for property sales, built as PySpark jobs.

Raw feeds are curated, merged into versioned dimensions and joined into a sales fact table.

* ``model`` declares the feeds and tables.
* ``functions`` contains column expressions, and ``operators`` contains DataFrame transformations.
* ``sources`` reads and writes files and tables.
* ``jobs`` and ``streaming`` are the entry points that maintain a warehouse.
* ``plans`` are named loads, checks, reports and models that run on a directory of tables.
"""

__version__ = "0.1.0"
