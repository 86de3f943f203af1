"""Readers and writers: business tables, tag specs, cells, profiles, documents."""
