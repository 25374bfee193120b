"""Geospatial analytics on property listings, as Spark DataFrame jobs."""
