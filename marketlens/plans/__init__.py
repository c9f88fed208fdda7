"""Folder-level jobs: each takes a SparkSession and a Parquet snapshot folder
and returns the finished DataFrame of one mart, report or model step."""
