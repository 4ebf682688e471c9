"""wayfarer: spatial and transit analytics as PySpark DataFrame jobs."""
