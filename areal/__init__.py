"""Spark jobs that move measures between geographies that do not nest.

The library builds a region-by-year panel of homelessness counts and housing and
economic covariates. Small areas (census tracts) are assigned to regions with a
distributed point-in-polygon join, population and household crosswalks are derived
from them, and tract, county and ZIP measures are rolled up through those
crosswalks as weighted means, pooled rates and allocated counts.

Subpackages:

* ``functions`` - aggregate kernels and geometry column expressions.
* ``sources``   - typed scans of the raw input tables and the writers.
* ``operators`` - DataFrame-to-DataFrame steps: spatial, crosswalk, indicators,
  panel assembly, profiling and data-quality checks.
* ``plans``     - named jobs that read a folder of input tables and compose the
  operators.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
