"""Readers for tables, text files, sockets and Kafka topics."""
