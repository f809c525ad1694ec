"""Reports on the analysis data: quality, trends, lot flow, equipment, traceability and likely causes."""
