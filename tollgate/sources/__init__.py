"""Readers: raw trip tables, the zone lookup, the file listing and rainfall."""
