"""Statistical and predictive sales models. Invoices are aggregated in Spark before fitting."""
