"""indicia: urban open-data indicators on Apache Spark.

Raw municipal and national files are cleaned into Silver tables, aggregated
into Gold indicator tables and served to dashboards, analytics and question
retrieval, all as DataFrame jobs.
"""

__version__ = "0.1.0"
