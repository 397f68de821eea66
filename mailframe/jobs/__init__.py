"""Batch jobs that modify a store. Each can be interrupted at any point and safely rerun."""
