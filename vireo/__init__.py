"""vireo: Spark jobs for picture classification and flight-delay reporting."""

__version__ = "0.1.0"
