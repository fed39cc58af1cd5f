"""Shared source transformations: latest box score lines, valid transactions and primary ids."""
