"""Spark-native ETL, dimensional models, OLAP reports, log and text analytics and data-quality checks."""
