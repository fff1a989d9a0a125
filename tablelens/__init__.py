"""tablelens: profiling, cleaning and segmenting tables on Spark.

The package is organised in layers:

* ``sources``   - declared schemas, readers and writers for the listing and
  venue tables (Parquet, CSV).
* ``functions`` - column expressions: rounding rules, null-safe ratios,
  substring flags, date arithmetic.
* ``operators`` - reusable DataFrame -> DataFrame operators: exact
  distributed quantiles, global equal-count tiles, outlier trimming,
  profiles, shares, histograms, density curves and the phi-K association.
* ``plans``     - the property-listing and food-venue analyses composed from
  the operators, plus ``run_*`` jobs that read a folder of tables.
"""

__all__ = ["sources", "functions", "operators", "plans"]
