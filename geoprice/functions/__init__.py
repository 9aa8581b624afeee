"""Column expressions for packed region strings."""

from geoprice.functions.regions import (
    STATE_CODES,
    county_token,
    region_tokens,
    state_token,
    strip_space,
    zip_code,
)

__all__ = [
    "STATE_CODES",
    "county_token",
    "region_tokens",
    "state_token",
    "strip_space",
    "zip_code",
]
