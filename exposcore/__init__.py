"""exposcore: area exposure-risk scoring on Spark.

The library turns phone location reports and map data into a dated risk
score per neighbourhood:

* ``operators.sequences`` orders each user's reports and finds stays
  (runs of three or more consecutive reports in one area);
* ``operators.scores`` damps, sums and multiplies stays by an area's
  person-area ratio;
* ``operators.spatial`` joins map polygons and points by containment;
* ``operators.landuse`` measures outdoor, house and commercial surface and
  turns it into the person-area ratio;
* ``operators.hierarchy`` discovers which administrative areas lie in which;
* ``plans`` wires these into the scheduled jobs that refresh the area
  registry and append the score log;
* ``streaming`` keeps the same results current as reports arrive.

Every operator is a function from DataFrames to DataFrames; only
``sources`` reads or writes storage.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
