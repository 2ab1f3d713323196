"""Idempotent batch jobs. Each reads its inputs and writes its outputs."""
