"""Relational building blocks over message logs, expressed with DataFrame operators."""
