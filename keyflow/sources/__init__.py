"""Log readers and idempotent sinks."""
