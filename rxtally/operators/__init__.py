"""DataFrame-to-DataFrame transformations.

Unless documented otherwise, functions expect validated rows (see ``validation.filter_valid_rows``) matching the
schemas in ``rxtally.datasets``, compare strings exactly, and include duplicate and reverted claims.
"""
