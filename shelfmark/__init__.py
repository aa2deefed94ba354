"""shelfmark: a Spark warehouse and reporting toolkit for university-library usage data.

The package cleans three raw feeds (book loans, digital-usage export files and study-room
bookings), loads them into a star schema with stable surrogate keys and an audit of
rejected rows, and answers ranking, trend, drill-down, roll-up, slice, dice, pivot and
dashboard questions.  Every step is a DataFrame transformation, so Spark plans, partitions
and distributes the work.

Layout:

* ``functions``  column expressions for the per-value rules (dates, numbers, labels)
* ``sources``    readers and writers for tables, feeds and dashboard files
* ``operators``  table-level steps: export parsing, staging, dimensions, facts, profiles
* ``plans``      reports, OLAP navigation, pivots, dashboards and the warehouse loads
* ``streaming``  Structured Streaming versions of the dashboards and the digital feed
"""

__version__ = "0.1.0"
