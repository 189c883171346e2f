"""Structured Streaming jobs over arriving lake files, re-deliveries and archive deliveries.

Every job keeps its progress in a checkpoint folder and writes its sink so
that replaying a micro-batch gives the same sink (idempotent writes keyed by
partition, version logs compared with '>'), which makes a stop and restart at
any point lose nothing and apply nothing twice.
"""
