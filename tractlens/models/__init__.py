"""Statistical models of the interest rate that a borrower pays."""
