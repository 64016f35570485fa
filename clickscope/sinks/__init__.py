"""Outputs: text folders, keyed result tables, relational tables and topics."""
