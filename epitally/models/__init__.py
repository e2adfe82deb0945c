"""Statistical and predictive models fitted on the panel data."""
