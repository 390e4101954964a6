"""Column expressions shared by the operators."""

from routegraph.functions.hashing import hashed_uniform, vertex_id
from routegraph.functions.names import clean_label, station_key
from routegraph.functions.numbers import parse_decimal

__all__ = ["clean_label", "hashed_uniform", "parse_decimal", "station_key", "vertex_id"]
