"""Skew-resistant joins, scans and graph traversals that stay balanced when one key holds most of the rows."""
