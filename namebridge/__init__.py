"""Build entity knowledge bases and link document collections to them, on Apache Spark."""
