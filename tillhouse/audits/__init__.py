"""Read-only audits of exports, feeds, stored invoices and load history."""
