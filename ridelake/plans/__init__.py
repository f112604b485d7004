"""Restartable batch jobs that compose operators and write their outputs."""
