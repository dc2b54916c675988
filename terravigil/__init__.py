"""Climate and natural-hazard data lake on Apache Spark.

Weather observations, earthquake catalogues, polled earthquake feeds and a
stream of hazard alerts are landed, cleaned into a partitioned lake and turned
into daily to decadal aggregates, anomalies, trends, correlations and compound
risk scores.  Every operator is a plain ``DataFrame -> DataFrame`` function
built from Spark built-ins, so Catalyst plans, prunes and pushes down the whole
chain.

Sub-packages:

* ``functions`` - column expressions: classification ladders, labels, safe
  statistics and time helpers.
* ``sources`` - readers and writers of the lake layers, landed files and
  dataset snapshots.
* ``operators`` - cleaning, aggregation, window, anomaly, trend and
  statistics operators.
* ``streaming`` - the hazard-alert stream: parsing, stamping, archiving and
  publishing, plus batch views over parsed alerts.
* ``plans`` - jobs that chain operators and persist their outputs, and the
  named queries that run them over a folder of input tables.
"""

__version__ = "0.1.0"
