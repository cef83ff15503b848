"""Models trained on the cleaned data using Spark MLlib or plain aggregations."""
