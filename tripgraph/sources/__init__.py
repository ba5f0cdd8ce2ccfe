"""Inputs: provider tables, other given tables and the landing-folder listing."""
