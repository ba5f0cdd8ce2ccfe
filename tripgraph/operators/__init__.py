"""Distributed operators: cleaning, batching, bands, graphs, vectors and PageRank."""
