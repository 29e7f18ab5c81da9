"""SQL expression builders. None of them trigger a Spark job."""
