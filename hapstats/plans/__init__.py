"""Job plans: the table chain, the served queries, the batch and incremental refreshes."""
