"""DataFrame-to-DataFrame operators of the billing, routing, audit and alert jobs."""
