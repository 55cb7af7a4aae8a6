"""Column expression builders. None of them triggers a Spark job."""
