"""Column expressions composed of Spark built-in functions; none of them triggers a job."""
