"""Column expressions shared by the operators. All run inside the JVM."""

from staylens.functions.listing import amenity_set, price_value
from staylens.functions.geo import EARTH_RADIUS_KM, haversine_km

__all__ = [
    "EARTH_RADIUS_KM", "amenity_set", "haversine_km", "price_value",
    
]
