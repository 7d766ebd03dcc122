"""Readers that parse raw payloads (JSON bodies, ZIP archives, packed arrays) into typed rows."""
