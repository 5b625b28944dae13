"""Credit-risk scorecard building, validation and scoring on Spark.

The package is organised by layer:

* ``sources``   - reading the loan tables with declared schemas, writing result tables.
* ``functions`` - column expressions (labels, cleaning, bins, score scaling).
* ``operators`` - DataFrame-to-DataFrame building blocks (WOE tables, PSI, AUC/KS,
  logistic fitting, stepwise selection, VIF, points cards, boosted trees, ...).
* ``plans``     - end-to-end jobs over a folder of loan tables, one function per job.
* ``streaming`` - Structured Streaming versions of the encoding, labelling and
  scoring jobs.

Row-level loan data stays on the cluster; only bin tables, small moment matrices
and model coefficients are brought to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
