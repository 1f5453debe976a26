"""Company-wide views and audits across sales, logistics and stock."""
