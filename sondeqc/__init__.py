"""Quality grading and statistics for continuous water-quality logger data, on Spark.

Subpackages: ``functions`` (column helpers), ``sources`` (tables, CSV, store,
database), ``operators`` (DataFrame -> DataFrame steps), ``plans`` (whole
jobs) and ``streaming`` (incremental grading of arriving submissions).
"""

__version__ = "0.1.0"
