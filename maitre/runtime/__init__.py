"""Job runtime support: session config, size limits, shared scratch space and concurrent actions."""
