"""Incremental exports: catalogue upserts, version history and change impact analysis."""
