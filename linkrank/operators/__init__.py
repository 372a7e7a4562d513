"""DataFrame operators of the link graph and its ranking."""
