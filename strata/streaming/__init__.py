"""Incremental processing: file ingest, stream-static enrichment, streamed marts."""
