"""A Spark lakehouse for citizen requests: petitions, complaints, claims and suggestions."""

__version__ = "0.1.0"
