"""Inputs: named Parquet tables, text and CSV folders (once or watched),
tables replayed as streams, Kafka topics as record tables and generated
sequences."""
