"""Batch jobs that move a store from one consistent state to the next."""
