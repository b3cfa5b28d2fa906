"""ledgerlens: receipt and invoice analytics on Spark.

Extracts vendor, date and total from OCR output, scores totals against
robust per-vendor statistics, flags likely forgeries with explainable rules
and MLlib models, and profiles and evaluates labelled receipt datasets.
"""

__version__ = "0.1.0"
