"""Reports, OLAP navigation, pivots, dashboards and the warehouse loads, each also
available as a job of ``(spark, root)`` that reads its tables from a folder."""
