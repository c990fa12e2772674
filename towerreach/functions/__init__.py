"""Column expressions built only from Spark's built-in functions."""

from towerreach.functions.files import diff_file_name, file_name_day
from towerreach.functions.geo import haversine_m, unit_vector
from towerreach.functions.keys import tower_identifier, tower_identifier_hash32, tower_identifier_md5
from towerreach.functions.positions import parse_coordinate

__all__ = [
    "diff_file_name",
    "file_name_day",
    "haversine_m",
    "parse_coordinate",
    "tower_identifier",
    "tower_identifier_hash32",
    "tower_identifier_md5",
    "unit_vector",
]
