"""A Spark lakehouse for hospital claims, from raw ingestion to risk scores and a readmission model."""

__version__ = "0.1.0"
