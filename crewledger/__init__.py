"""Job costing and payroll for a field-service firm, as PySpark batch and streaming jobs."""

__version__ = "0.1.0"
