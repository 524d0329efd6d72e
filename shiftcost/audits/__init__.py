"""Data quality audits of inputs and published metrics. Audits return results without publishing."""
