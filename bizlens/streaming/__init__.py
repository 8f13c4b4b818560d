"""Structured Streaming jobs: the request ledger, chat intent counts and daily
shop revenue, each restartable from its checkpoint without losing or
double-counting rows."""
