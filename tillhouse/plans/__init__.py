"""Lazy query plans that join the feeds into fact tables. These plans do not write output."""
